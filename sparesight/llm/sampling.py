"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label (all rows, where a label has fewer).

    A row is chosen by a hash of ``key`` against its label's share, so the
    choice is the same in every run and moves no rows. Rows with a null label
    are left out.
    """
    known = rows.where(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    if not sizes:
        return known.limit(0)
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_label / n))])
    place = F.xxhash64(F.col(key).cast("string")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return known.where(place < F.element_at(shares, F.col(label)))
