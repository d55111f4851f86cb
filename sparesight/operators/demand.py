"""Demand views over customer order lines: weekly demand, rankings, estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparesight.functions.fields import trim_blanks, utc_date, utc_days, week_code
from sparesight.session import materialize
from sparesight.operators.orders import (OPEN_STATUSES, REPORT_WAREHOUSES, distinct_order_lines,
                                         group_members, open_order_lines)


def weekly_part_demand(lines: DataFrame) -> DataFrame:
    """Lines and quantity per part and ISO week (YYWW of the ISO year) of entry, in UTC."""
    return (distinct_order_lines(lines.select("order_no", "line_no", "part_no", "qty", "entered_at"))
            .withColumn("week", week_code(utc_date("entered_at"), iso_year=True))
            .groupBy("part_no", "week")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty")))


def top_ordered_parts(lines: DataFrame, k: int = 20) -> DataFrame:
    """Per warehouse, the ``k`` parts with the largest open quantity (ties: smaller part).

    The rank filter lets Spark insert a partial window-group limit before the
    shuffle, so each map task forwards at most ``k`` rows per warehouse.
    """
    per_part = (distinct_order_lines(open_order_lines(lines, warehouses=None)
                                     .select("order_no", "line_no", "part_no", "wh", "qty"))
                .groupBy(F.col("wh").alias("warehouse"), "part_no")
                .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("ordered_qty"),
                     F.count(F.lit(1)).alias("lines")))
    order = Window.partitionBy("warehouse").orderBy(F.col("ordered_qty").desc(), F.col("part_no"))
    return (per_part.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("warehouse", F.col("rank").cast("int"), "part_no", "ordered_qty", "lines"))


def ungrouped_open_order_customers(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Customers with open lines in the report warehouses who are in no group."""
    open_lines = (open_order_lines(lines, REPORT_WAREHOUSES, OPEN_STATUSES)
                  .withColumn("customer_id", trim_blanks("customer_id"))
                  .join(group_members(groups).select(F.col("cust").alias("customer_id")),
                        "customer_id", "left_anti")
                  .select("order_no", "line_no", "customer_id", "part_no", "qty"))
    per_part = (distinct_order_lines(open_lines)
                .groupBy("customer_id", "part_no")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty")))
    return (per_part.groupBy("customer_id")
            .agg(F.sum("lines").cast("long").alias("lines"), F.sum("qty").cast("long").alias("ordered_qty"),
                 F.count(F.lit(1)).alias("parts")))


def distinct_customers_per_part(lines: DataFrame, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Distinct customers per part, exact by default.

    ``exact`` de-duplicates (part, customer) pairs map-side and shuffles only
    distinct pairs, then counts per part: every figure is exact, including
    small ones where a sketch's collisions exceed a few percent. ``sketch``
    uses HyperLogLog++ with relative standard deviation ``rsd``, which keeps
    one fixed-size sketch per part and task for very wide parts.
    """
    cust = trim_blanks("customer_id")
    if method == "sketch":
        return (lines.groupBy("part_no")
                .agg(F.approx_count_distinct(cust, rsd).cast("double").alias("customers")))
    return (lines.select("part_no", cust.alias("cust")).distinct()
            .groupBy("part_no").agg(F.count("cust").cast("double").alias("customers")))


def quantity_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of line quantity per trimmed warehouse.

    ``percentile_approx`` returns observed values with rank error at most
    n / accuracy; its sketches merge map-side.
    """
    dedup = distinct_order_lines(lines.select("order_no", "line_no", "warehouse", "qty"))
    q = F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy)
    return (dedup.where(F.col("qty").isNotNull())
            .groupBy(trim_blanks("warehouse").alias("warehouse"))
            .agg(q.alias("q"))
            .select("warehouse", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def hot_parts(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Parts that each take at least ``min_share`` of all distinct order lines.

    Counts per part are exact (partial aggregation handles the hot parts) and
    are materialized once; the total is a scalar subquery over them, so
    nothing crosses the driver but one number.
    """
    counts = materialize(distinct_order_lines(lines.select("order_no", "line_no", "part_no"))
                         .groupBy("part_no").agg(F.count(F.lit(1)).alias("n")))
    return counts.sparkSession.sql(
        "SELECT part_no, n / (SELECT sum(n) FROM {counts}) AS share FROM {counts} "
        "WHERE n >= :min_share * (SELECT sum(n) FROM {counts})",
        args={"min_share": min_share}, counts=counts)


def weekly_demand_forecast(lines: DataFrame, as_of: dt.date, horizon: int = 4,
                           alpha: float = 0.3, history_weeks: int = 52) -> DataFrame:
    """Forecast weekly ordered quantity per part with simple exponential smoothing.

    Weekly demand over the last ``history_weeks`` complete weeks before ``as_of``
    (the week of ``as_of`` itself counts only when it ends that day; weeks without lines count as 0) is smoothed with factor ``alpha``
    starting from 0: level = sum over weeks of alpha * (1 - alpha) ** age *
    qty, where age is the number of weeks before the last history week.
    Because empty weeks add nothing to that sum, it is a single aggregation
    per part with no zero-filling. The level is the forecast of each of the
    ``horizon`` weeks after that of ``as_of``. Also reported: the plain mean over the history
    and the number of weeks with demand.
    """
    this_monday = as_of - dt.timedelta(days=as_of.weekday())
    next_day = as_of + dt.timedelta(days=1)
    end_monday = next_day - dt.timedelta(days=next_day.weekday(), weeks=1)
    start_monday = end_monday - dt.timedelta(weeks=history_weeks - 1)
    monday = F.trunc(utc_date("entered_at"), "week")
    weekly = (distinct_order_lines(lines.select("order_no", "line_no", "part_no", "qty", "entered_at"))
              .where(utc_days("entered_at", start_monday, end_monday + dt.timedelta(days=6)))
              .withColumn("monday", monday)
              .groupBy("part_no", "monday").agg(F.sum(F.coalesce("qty", F.lit(0))).alias("qty")))
    age = (F.datediff(F.lit(end_monday), F.col("monday")) / 7).cast("int")
    level = (weekly.groupBy("part_no")
             .agg(F.sum(F.col("qty") * F.lit(alpha) * F.pow(F.lit(1 - alpha), age)).alias("level"),
                  (F.sum("qty") / F.lit(history_weeks)).alias("mean_weekly_qty"),
                  F.count(F.lit(1)).alias("weeks_with_demand")))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("weeks_ahead")
    return (level.select("*", ahead)
            .withColumn("week_start", F.date_add(F.lit(this_monday), F.col("weeks_ahead") * 7))
            .select("part_no", week_code("week_start", iso_year=True).alias("week"), "week_start",
                    "weeks_ahead", F.round("level", 3).alias("forecast_qty"),
                    F.round("mean_weekly_qty", 3).alias("mean_weekly_qty"), "weeks_with_demand"))


# Age buckets of open order lines in days since entry: (label, first day, last day).
AGE_BUCKETS = (("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None))


def forecast_backtest(lines: DataFrame, as_of: dt.date, test_weeks: int = 10, mean_weeks: int = 13,
                      alpha: float = 0.3, history_weeks: int = 52) -> DataFrame:
    """Error of the smoothed forecast and of a plain mean over the last complete weeks.

    Each test week is predicted from the weeks before it only: by exponential
    smoothing as in :func:`weekly_demand_forecast`, and by the mean of
    ``mean_weeks`` weeks. Output per part with an order line since the first of
    those weeks: demand over the test weeks, and the mean absolute error of both.
    All test weeks are sums of one aggregation per part.
    """
    next_day = as_of + dt.timedelta(days=1)
    end = next_day - dt.timedelta(days=next_day.weekday())
    tests = [end - dt.timedelta(weeks=k) for k in range(test_weeks, 0, -1)]
    weekly = (distinct_order_lines(lines.select("order_no", "line_no", "part_no", "qty", "entered_at"))
              .where(utc_days("entered_at", tests[0] - dt.timedelta(weeks=history_weeks), end - dt.timedelta(days=1)))
              .groupBy("part_no", F.trunc(utc_date("entered_at"), "week").alias("monday"))
              .agg(F.sum(F.coalesce("qty", F.lit(0))).alias("qty")))
    sums = []
    for i, week in enumerate(tests):
        ago = F.datediff(F.lit(week), F.col("monday")) / 7
        sums += [F.sum(F.when(ago == 0, F.col("qty")).otherwise(0)).alias(f"actual_{i}"),
                 (F.sum(F.when(ago.between(1, mean_weeks), F.col("qty")).otherwise(0)) / mean_weeks).alias(f"mean_{i}"),
                 F.sum(F.when(ago.between(1, history_weeks), F.col("qty") * alpha * F.pow(F.lit(1 - alpha), ago - 1))
                       .otherwise(0.0)).alias(f"forecast_{i}")]
    recent = F.max("monday") >= F.lit(tests[0] - dt.timedelta(weeks=mean_weeks))
    parts = weekly.groupBy("part_no").agg(*sums, recent.alias("recent")).where("recent")

    def error(of: str) -> Column:
        return sum(F.abs(F.col(f"{of}_{i}") - F.col(f"actual_{i}")) for i in range(test_weeks)) / test_weeks
    return parts.select("part_no", sum(F.col(f"actual_{i}") for i in range(test_weeks)).cast("long").alias("actual"),
                        error("mean").alias("mean_error"), error("forecast").alias("forecast_error"))


def open_order_aging(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Open order lines per part, trimmed warehouse and age bucket on ``as_of``.

    Age is whole days from the UTC entry date to ``as_of``; lines entered
    after ``as_of`` are not yet open on that date and are left out. Output:
    ``part_no, warehouse, age_bucket, lines, qty, oldest_entered_at``.
    """
    age = F.datediff(F.lit(as_of), utc_date("entered_at"))
    bucket = None
    for label, low, high in AGE_BUCKETS:
        cond = age >= low if high is None else age.between(low, high)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    open_lines = (open_order_lines(lines, warehouses=None)
                  .select("order_no", "line_no", "part_no", "wh", "qty", "entered_at"))
    return (distinct_order_lines(open_lines)
            .where(utc_days("entered_at", None, as_of))
            .groupBy("part_no", F.col("wh").alias("warehouse"), bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"),
                 F.min("entered_at").alias("oldest_entered_at")))


def stock_cover(stock: DataFrame, lines: DataFrame, as_of: dt.date, history_weeks: int = 13,
                warehouses=REPORT_WAREHOUSES) -> DataFrame:
    """Weeks of demand that stock on hand and in transit covers, per part and warehouse.

    Demand is the quantity of every distinct order line (any status, NULL
    quantity as 0, returns as negative) entered in the ``history_weeks * 7``
    days up to and including ``as_of`` (UTC dates). A row exists for every
    part with a stock row or with demand in a listed warehouse; ``avail``
    (on hand minus reserved) and ``in_transit`` stay NULL without a stock
    row. ``weeks_of_cover`` is (avail + in transit, NULL as 0) divided by the
    mean weekly demand, NULL when that demand is not positive.

    Demand is aggregated per part and warehouse before the join, so a hot
    part arrives as one row and the full outer join meets unique keys on
    both sides.
    """
    first_day = as_of - dt.timedelta(days=history_weeks * 7 - 1)
    recent = (distinct_order_lines(lines.select("order_no", "line_no", "part_no", "warehouse", "qty",
                                                "entered_at"))
              .where(utc_days("entered_at", first_day, as_of))
              .withColumn("wh", trim_blanks("warehouse"))
              .where(F.col("wh").isin(list(warehouses))))
    demand = (recent.groupBy("part_no", "wh")
              .agg(F.count(F.lit(1)).alias("demand_lines"),
                   F.sum(F.coalesce("qty", F.lit(0))).alias("demand_qty")))
    on_hand = (stock.select("part_no", trim_blanks("warehouse").alias("wh"),
                            (F.col("on_hand") - F.col("reserved")).alias("avail"), "in_transit")
               .where(F.col("wh").isin(list(warehouses))))
    mean = F.coalesce("demand_qty", F.lit(0)) / F.lit(float(history_weeks))
    supply = F.coalesce("avail", F.lit(0)) + F.coalesce("in_transit", F.lit(0))
    return (on_hand.join(demand, ["part_no", "wh"], "full")
            .select("part_no", F.col("wh").alias("warehouse"), "avail", "in_transit",
                    F.coalesce("demand_lines", F.lit(0)).cast("long").alias("demand_lines"),
                    F.coalesce("demand_qty", F.lit(0)).cast("long").alias("demand_qty"),
                    mean.alias("mean_weekly_qty"),
                    F.when(mean > 0, supply / mean).alias("weeks_of_cover")))
