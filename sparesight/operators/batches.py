"""Order-dependent steps over uploaded files (batches) without one task per batch.

Uploaded files are processed in row order, and a single file may hold a large
share of all rows. A window partitioned by batch alone would put that file in
one task, so each operator here splits a batch into fixed-width ranges of its
order column (``segment``), works within segments in parallel, and stitches
segments together through a small per-segment table (prefix sums and the
last value of the previous segment). The per-segment table has one row per
segment, so even a hot batch gives only ``rows / width`` rows there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparesight.session import materialize

# Rows of one batch handled together in one window partition.
SEGMENT_WIDTH = 1 << 16


def _segment(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def number_rows(df: DataFrame, by: Sequence[str], order_col: str, name: str = "position",
                width: int = SEGMENT_WIDTH, segment: Column | None = None) -> DataFrame:
    """Zero-based position of each row within its batch, by ``order_col``.

    Position = rows of earlier segments of the batch + row number within
    the segment. Order values must be distinct within a batch. ``segment``
    overrides the fixed-width ranges with any column that increases with
    the order (for example the byte offset of a file split).
    """
    by = list(by)
    seg = df.withColumn("_seg", _segment(order_col, width) if segment is None else segment)
    local = F.row_number().over(Window.partitionBy(*by, "_seg").orderBy(order_col)) - 1
    counts = seg.groupBy(*by, "_seg").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_seg", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (seg.withColumn("_local", local)
            .join(offsets, [*by, "_seg"], "left")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_seg", "_local", "_off"))


def previous_values(df: DataFrame, by: Sequence[str], order_cols: Sequence[str], values: Sequence[str],
                    segment_cols: Sequence[str] | None = None, name: str = "previous") -> DataFrame:
    """Adds ``name``: a struct of ``values`` from the previous row of the group, NULL for the first.

    Rows are ordered by ``order_cols`` within ``by``. ``segment_cols``
    (default: the leading order columns but the last, plus a fixed-width range
    of the last) cut a group into consecutive pieces handled in parallel; the
    first row of a piece takes the last row of the previous non-empty piece.
    """
    by, order_cols, values = list(by), list(order_cols), list(values)
    made_segment = segment_cols is None
    if made_segment:
        df = df.withColumn("_seg", _segment(order_cols[-1], SEGMENT_WIDTH))
        segment_cols = [*order_cols[:-1], "_seg"]
    segment_cols = list(segment_cols)
    within = Window.partitionBy(*by, *segment_cols).orderBy(*order_cols)
    vals = F.struct(*[F.col(v).alias(v) for v in values])
    df = df.withColumn("_prev", F.lag(vals).over(within))
    last = (df.groupBy(*by, *segment_cols)
            .agg(F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)], vals.alias("v")))
                 .alias("_last")))
    across = Window.partitionBy(*by).orderBy(*segment_cols)
    last = last.select(*by, *segment_cols, F.lag(F.col("_last.v")).over(across).alias("_prev_seg"))
    out = (df.join(last, [*by, *segment_cols], "left")
           .withColumn(name, F.when(F.col("_prev").isNotNull(), F.col("_prev")).otherwise(F.col("_prev_seg")))
           .drop("_prev", "_prev_seg"))
    return out.drop("_seg") if made_segment else out


def number_runs(df: DataFrame, by: Sequence[str], order_col: str, key: str, name: str = "run",
                width: int = SEGMENT_WIDTH) -> DataFrame:
    """1 plus the number of changes of ``key`` between consecutive rows of the batch, per row.

    Changes are flagged against the previous row (see :func:`previous_values`),
    counted cumulatively within a segment, and offset by the changes of earlier
    segments.
    """
    by = list(by)
    seg = df.withColumn("_seg", _segment(order_col, width))
    seg = previous_values(seg, by, [order_col], [key], segment_cols=["_seg"], name="_p")
    change = (F.col("_p").isNotNull() & ~F.col(f"_p.{key}").eqNullSafe(F.col(key))).cast("long")
    seg = seg.withColumn("_chg", change)
    upto = Window.partitionBy(*by, "_seg").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    totals = seg.groupBy(*by, "_seg").agg(F.sum("_chg").alias("_segchg"))
    before = Window.partitionBy(*by).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_seg", F.coalesce(F.sum("_segchg").over(before), F.lit(0)).alias("_off"))
    return (seg.withColumn("_cum", F.sum("_chg").over(upto))
            .join(offsets, [*by, "_seg"], "left")
            .withColumn(name, (F.lit(1) + F.col("_off") + F.col("_cum")).cast("int"))
            .drop("_seg", "_p", "_chg", "_cum", "_off"))


def first_stop(df: DataFrame, by: Sequence[str], order_col: str, stop: Column, name: str = "stop_at") -> DataFrame:
    """Adds ``name``: the smallest ``order_col`` in the batch where ``stop`` holds (NULL if none).

    An aggregation per batch with partial aggregation, joined back; rows with
    ``order_col >= stop_at`` are the stop row and everything after it.
    """
    by = list(by)
    stops = df.groupBy(*by).agg(F.min(F.when(stop, F.col(order_col))).alias(name))
    return df.join(stops, by, "left")


def copies_of(df: DataFrame, cols: Sequence[str], name: str = "copies") -> DataFrame:
    """Adds ``name``: how many rows share these column values (NULLs equal).

    Counted per value combination with partial aggregation, then joined back
    with null-safe keys; adaptive execution splits a hot combination's rows.
    """
    cols = list(cols)
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
    renamed = counts.select(*[F.col(c).alias(f"_k_{c}") for c in cols], name)
    cond = [df[c].eqNullSafe(renamed[f"_k_{c}"]) for c in cols]
    return df.join(renamed, cond, "left").drop(*[f"_k_{c}" for c in cols])


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: str, name: str = "so_far") -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the row and all rows before it in ``order``, within ``by``.

    For groups too large for one task, whatever the spread of the order
    columns. Rows are dealt to tasks by ranges of the order and stored once, so
    that the ranges stay the same for both steps: sums within a range, and the
    sums of all earlier ranges, of which there are no more than tasks.
    """
    by = list(by)
    ranged = materialize(df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()))
    upto = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*by, "_range").agg(F.sum(value).alias("_sum"))
    earlier = sums.select(*by, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    return (ranged.withColumn("_within", F.sum(value).over(upto)).join(earlier, [*by, "_range"])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_range", "_within", "_before"))
