"""Report profiles and outbox records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparesight.functions.fields import render_text


def column_widths(report: DataFrame, by: Sequence[str] = (), null_labels: Mapping[str, str] | None = None
                  ) -> DataFrame:
    """Display width per report column: the longer of its name and its longest rendered value.

    Values render as plain text (integers in decimal, NULL as empty or as the
    column's label in ``null_labels``); width counts characters. One
    aggregation computes every column's maximum (grouped by ``by`` when
    given, with partial aggregation), then the wide row is unpivoted.
    Output: ``*by, column_name, width, position`` (position = column order).
    """
    null_labels = dict(null_labels or {})
    cols = [c for c in report.columns if c not in by]
    aggs = [F.max(F.char_length(render_text(c, null_labels.get(c, "")))).alias(f"w{i}")
            for i, c in enumerate(cols)]
    wide = report.groupBy(*by).agg(*aggs) if by else report.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                                 F.greatest(F.lit(len(c)), F.coalesce(F.col(f"w{i}"), F.lit(0))).alias("width"))
                        for i, c in enumerate(cols)])
    return (wide.select(*by, F.inline(entries))
            .select(*by, "column_name", F.col("width").cast("int"), F.col("position").cast("int")))
