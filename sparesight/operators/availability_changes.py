"""The availability report as it changed from day to day.

A row of the report, one part for one customer group, can only change on a day
when an order line of the group names the part or its stock is counted. So the
report is worked out for those days alone, from sums by day, and compared with
the day before. The parts are independent of each other: when data arrives, the
parts that it names can be worked out again by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparesight.functions.fields import trim_blanks, utc_date
from sparesight.operators.availability import REPORT_SUPPLIERS, for_each_group, grouped_open_lines, primary_sourcing

VALUES = ("avail_05", "avail_adc", "in_transit_05", "in_transit_adc", "ordered_05", "ordered_adc")
CHANGE_COLUMNS = ("day", "group_name", "part_no", "change", *VALUES)


def counted_stock(stock: DataFrame) -> DataFrame:
    """One row per part with the stock of both report warehouses and the day each was counted."""
    wh = trim_blanks("warehouse")
    activity = sum((F.coalesce(c, F.lit(0)) for c in ("on_hand", "reserved", "in_transit")), F.lit(0))
    row = F.struct(utc_date("counted_at").alias("day"), (F.col("on_hand") - F.col("reserved")).alias("avail"),
                   F.col("in_transit"), activity.alias("activity"))
    return stock.where(wh.isin("05", "ADC")).groupBy("part_no").agg(
        F.max(F.when(wh == "05", row)).alias("s05"), F.max(F.when(wh == "ADC", row)).alias("sadc"))


def report_changes(parts: DataFrame, sourcing: DataFrame, stock: DataFrame, lines: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per day, group and part whose report row differs from the day before.

    ``change`` is ``added``, ``removed`` (all values NULL) or ``changed``. A day's
    report counts the order lines entered and the stock counted up to its end (UTC).
    """
    listed = primary_sourcing(sourcing).where(F.col("primary_supplier_id").isin(list(REPORT_SUPPLIERS)))
    held = (parts.select("part_no").join(listed, "part_no", "left_semi").join(counted_stock(stock), "part_no"))
    ordered = (grouped_open_lines(lines.withColumn("day", utc_date("entered_at")), groups, keep=["day"])
               .groupBy("group_name", "part_no", "day")
               .agg(*[F.sum(F.when(F.col("wh") == w, F.col("qty"))).alias(f"ordered_{w.lower()}") for w in ("05", "ADC")]))
    counts = for_each_group(held.select("part_no", F.explode(F.array_distinct(F.filter(
        F.array("s05.day", "sadc.day"), lambda d: d.isNotNull()))).alias("day")), groups)
    days = (ordered.unionByName(counts, allowMissingColumns=True).groupBy("group_name", "part_no", "day")
            .agg(F.sum("ordered_05").alias("ordered_05"), F.sum("ordered_adc").alias("ordered_adc")))

    # one row for each day of a group and part at most
    row = Window.partitionBy("group_name", "part_no").orderBy("day")
    rows = days.join(held, "part_no").withColumns({c: F.sum(c).over(row) for c in ("ordered_05", "ordered_adc")})
    for w in ("05", "adc"):
        counted = F.col(f"s{w}.day") <= F.col("day")
        rows = rows.withColumns({f"avail_{w}": F.when(counted, F.col(f"s{w}.avail")),
                                 f"in_transit_{w}": F.when(counted, F.col(f"s{w}.in_transit")),
                                 f"activity_{w}": F.when(counted, F.col(f"s{w}.activity")).otherwise(0)})
    now = F.when(F.col("activity_05") + F.col("activity_adc") != 0, F.struct(*VALUES))
    rows = rows.withColumn("now", now).withColumn("before", F.lag("now").over(row))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed"))
    return (rows.where(~F.col("now").eqNullSafe(F.col("before"))).withColumn("change", change)
            .select("day", "group_name", "part_no", "change", *[F.col(f"now.{c}").cast("long").alias(c) for c in VALUES]))
