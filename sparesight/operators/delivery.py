"""Which stock and purchase orders will serve each open order line, and when.

A part's open lines stand in a queue, and its supply in another: stock of the
first warehouse, of the next, then purchase orders by promised week. Both are
laid out as stretches of one number line of pieces, so what a line gets from a
source is the overlap of two stretches, and no line has to wait for the result
of the one before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparesight.functions.fields import trim_blanks
from sparesight.operators.orders import (OPEN_STATUSES, REPORT_WAREHOUSES, distinct_order_lines,
                                         open_order_lines)


def queued_lines(lines: DataFrame, warehouses: Sequence[str] = REPORT_WAREHOUSES,
                 statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Distinct open lines with ``upto``: the pieces wanted by the part's lines up to and with this one.

    Lines queue by entry time, order and line number. Quantities are first
    summed by part and hour, so the lines of a part that is ordered very often
    are added up hour by hour in separate tasks.
    """
    wanted = distinct_order_lines(
        open_order_lines(lines, warehouses, statuses).where("qty > 0")
        .select("order_no", "line_no", "part_no", "qty", "entered_at", F.date_trunc("hour", "entered_at").alias("hour")))
    earlier = Window.partitionBy("part_no").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (wanted.groupBy("part_no", "hour").agg(F.sum("qty").alias("hour_qty"))
             .select("part_no", "hour", F.coalesce(F.sum("hour_qty").over(earlier), F.lit(0)).alias("before")))
    within = (Window.partitionBy("part_no", "hour").orderBy("entered_at", "order_no", "line_no")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (wanted.withColumn("so_far", F.sum("qty").over(within)).join(hours, ["part_no", "hour"])
            .select("order_no", "line_no", "part_no", "qty", (F.col("before") + F.col("so_far")).alias("upto")))


def part_supply(stock: DataFrame, po_lines: DataFrame, warehouses: Sequence[str] = REPORT_WAREHOUSES) -> DataFrame:
    """One row per part: free stock ``stock_X`` of each warehouse X, and ``arrivals``.

    ``arrivals`` lists the promised weeks in order, each with the pieces
    ordered up to and with it, so it is no longer than the number of weeks.
    """
    free = F.col("on_hand") - F.col("reserved")
    held = (stock.withColumn("wh", trim_blanks("warehouse")).where(F.col("wh").isin(list(warehouses)))
            .groupBy("part_no")
            .agg(*[F.greatest(F.sum(F.when(F.col("wh") == w, free)), F.lit(0)).alias(f"stock_{w.lower()}")
                   for w in warehouses]))
    so_far = Window.partitionBy("part_no").orderBy("prom_week")
    weeks = (po_lines.where("is_open AND order_qty > 0 AND prom_week IS NOT NULL")
             .groupBy("part_no", "prom_week").agg(F.sum("order_qty").alias("qty"))
             .withColumn("upto", F.sum("qty").over(so_far))
             .groupBy("part_no").agg(F.array_sort(F.collect_list(F.struct("upto", "prom_week"))).alias("arrivals")))
    return held.join(weeks, "part_no", "full")


def delivery_plan(lines: DataFrame, stock: DataFrame, po_lines: DataFrame,
                  warehouses: Sequence[str] = REPORT_WAREHOUSES) -> DataFrame:
    """Per open order line the pieces drawn from each source, the shortage, and the week it is complete.

    ``ready_week`` is NULL for a line that stays short, 0 when stock alone
    serves it, else the latest promised week it draws on.
    """
    planned = queued_lines(lines, warehouses).join(part_supply(stock, po_lines, warehouses), "part_no", "left")
    start: Column = F.lit(0)
    drawn = {}

    def overlap(first: Column, last: Column) -> Column:
        return F.greatest(F.least("upto", last) - F.greatest(F.col("upto") - F.col("qty"), first), F.lit(0))

    for name in [w.lower() for w in warehouses]:
        end = start + F.coalesce(f"stock_{name}", F.lit(0))
        drawn[f"from_{name}"] = overlap(start, end).cast("long")
        start = end
    ordered = F.coalesce(F.try_element_at("arrivals", F.lit(-1))["upto"], F.lit(0))
    drawn["from_po"] = overlap(start, start + ordered).cast("long")
    served = F.filter("arrivals", lambda week: start + week["upto"] >= F.col("upto"))
    ready = (F.when(F.col("short_qty") > 0, None).when(F.col("from_po") == 0, 0)
             .otherwise(F.try_element_at(served, F.lit(1))["prom_week"]))
    return (planned.withColumns(drawn)
            .withColumn("short_qty", F.col("qty") - sum((F.col(c) for c in drawn), F.lit(0)))
            .select("order_no", "line_no", "part_no", "qty", *drawn, F.col("short_qty").cast("long").alias("short_qty"),
                    ready.cast("int").alias("ready_week")))
