"""Which parts to reorder, and how to hand out stock that is to be used up.

Order lines are filtered and reduced to the columns in use before repeated
extract rows are removed, and summed per part before they meet another table,
so a part that a tenth of all lines name is one row in every join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparesight.functions.fields import fill_zero, replacement_code, trim_blanks, utc_days
from sparesight.operators.availability import REPORT_SUPPLIERS, primary_sourcing, stock_by_warehouse
from sparesight.operators.orders import OPEN_STATUSES, REPORT_WAREHOUSES, distinct_order_lines, group_members

WEEKS_A_YEAR = 52


def part_demand(lines: DataFrame, as_of: dt.date, warehouses: Sequence[str] = REPORT_WAREHOUSES,
                statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Per part ``rolling_demand``, ordered within a year up to ``as_of``, and ``open_orders``, whenever they were entered."""
    year_ago = dt.date(as_of.year - 1, as_of.month, min(as_of.day, 28) if as_of.month == 2 else as_of.day)
    this_year = utc_days("entered_at", year_ago + dt.timedelta(days=1), None)
    is_open = trim_blanks("status").isin(list(statuses)) & (F.col("qty") > 0)
    counted = distinct_order_lines(
        lines.where(utc_days("entered_at", None, as_of) & trim_blanks("warehouse").isin(list(warehouses)))
        .where(this_year | is_open)
        .select("order_no", "line_no", "part_no", "qty", this_year.alias("this_year"), is_open.alias("is_open")))
    return counted.groupBy("part_no").agg(F.sum(F.when(F.col("this_year"), F.col("qty"))).alias("rolling_demand"),
                                          F.sum(F.when(F.col("is_open"), F.col("qty"))).alias("open_orders"))


def reorder_suggestions(parts: DataFrame, sourcing: DataFrame, lines: DataFrame, stock: DataFrame, po_lines: DataFrame,
                        as_of: dt.date, cover_weeks: int = 8, warehouses: Sequence[str] = REPORT_WAREHOUSES) -> DataFrame:
    """Parts whose open orders and next ``cover_weeks`` exceed stock and purchase orders, with the missing pieces.

    The demand to cover is the last year's, in proportion, rounded up and never
    below 0. Only parts with a primary supplier are suggested. Missing
    quantities count as 0; negative stock stays negative.
    """
    held = (stock.where(trim_blanks("warehouse").isin(list(warehouses)))
            .groupBy("part_no").agg(F.sum("on_hand").alias("stock")))
    incoming = po_lines.where("is_open").groupBy("part_no").agg(F.sum("order_qty").alias("incoming"))
    joined = (parts.select("part_no", replacement_code("repl_a", "repl_b").alias("repl_code"))
              .join(primary_sourcing(sourcing), "part_no")
              .join(part_demand(lines, as_of, warehouses), "part_no", "left")
              .join(held, "part_no", "left").join(incoming, "part_no", "left"))
    sums = [fill_zero(c).cast("long").alias(c) for c in ("rolling_demand", "open_orders", "stock", "incoming")]
    # whole numbers: adding one less than the divisor before the division rounds up
    cover = F.expr(f"(greatest(rolling_demand, 0L) * {cover_weeks} + {WEEKS_A_YEAR - 1}) div {WEEKS_A_YEAR}")
    return (joined.select(F.col("primary_supplier_id").alias("supplier_id"), "part_no", "repl_code", *sums)
            .withColumn("sug_qty", F.col("open_orders") + cover - F.col("stock") - F.col("incoming"))
            .where("sug_qty > 0"))


def group_demand(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Pieces that each customer group ordered of each part; a customer counts once in each of its groups."""
    members = group_members(groups)
    ordered = distinct_order_lines(
        lines.where("qty > 0").select("order_no", "line_no", "part_no", trim_blanks("customer_id").alias("cust"), "qty")
        .join(members.select("cust"), "cust", "left_semi"))
    by_customer = ordered.groupBy("cust", "part_no").agg(F.sum("qty").alias("qty"))
    return by_customer.join(members, "cust").groupBy("part_no", "group_name").agg(F.sum("qty").alias("demand"))


def surplus_offers(parts: DataFrame, sourcing: DataFrame, stock: DataFrame, lines: DataFrame, groups: DataFrame,
                   warehouse: str = "05", suppliers: Sequence[str] = REPORT_SUPPLIERS) -> DataFrame:
    """Available stock of ``warehouse`` shared out to the groups that order the part, in proportion to demand.

    Shares are rounded down; the pieces left over go one each to the groups that
    lost the largest fractions, equal ones by name. The fractions of a part have
    one divisor, so the remainders tell their order exactly.
    """
    column = f"avail_{warehouse.lower()}"
    free = stock_by_warehouse(stock, [warehouse]).where(F.col(column) > 0).select("part_no", column)
    listed = primary_sourcing(sourcing).where(F.col("primary_supplier_id").isin(list(suppliers)))
    offered = parts.select("part_no").join(listed, "part_no", "left_semi").join(free, "part_no")
    # at most one row per group and part remains here
    part = Window.partitionBy("part_no")
    shares = (group_demand(lines, groups).join(offered, "part_no")
              .withColumn("total", F.sum("demand").over(part).cast("decimal(19,0)"))
              .withColumn("wanted", F.col(column).cast("decimal(19,0)") * F.col("demand").cast("decimal(19,0)"))
              .withColumn("share", F.expr("wanted div total")).withColumn("cut_off", F.col("wanted") % F.col("total"))
              .withColumn("place", F.row_number().over(part.orderBy(F.desc("cut_off"), "group_name")))
              .withColumn("left_over", F.col(column) - F.sum("share").over(part)))
    offer = F.col("share") + (F.col("place") <= F.col("left_over")).cast("long")
    return shares.select("part_no", "group_name", column, "demand", offer.alias("offer_qty"))
