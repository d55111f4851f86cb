"""Availability reporting jobs and the master-data and demand views around them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparesight.functions.fields import date_stamp
from sparesight.operators import availability as av
from sparesight.operators import catalog, delivery, demand
from sparesight.operators.orders import distinct_order_lines
from sparesight.operators.reporting import column_widths
from sparesight.session import shared_dir
from sparesight.sources.sinks import folder_value, partition_path
from sparesight.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2024, 6, 12)
DEFAULT_GROUP = "Southern Africa"


def reports_root(spark: SparkSession, name: str, output_root: str | None = None) -> str:
    """Where a report family is written: under ``output_root`` or the shared folder."""
    return f"{(output_root or shared_dir(spark) + '/reports').rstrip('/')}/{name}"


def availability_report(spark: SparkSession, root: str,
                        warehouses: Sequence[str] = av.REPORT_WAREHOUSES,
                        report_suppliers: Sequence[str] = av.REPORT_SUPPLIERS) -> DataFrame:
    """Availability report rows for all customer groups in one plan."""
    t = Tables(spark, root)
    return av.availability_report(t.part_master, t.stock_levels, t.part_sourcing, t.supplier_master,
                                  t.order_lines, t.customer_groups, warehouses=warehouses,
                                  report_suppliers=report_suppliers)


GROUP_REPORT_SQL = "SELECT * FROM {groups} WHERE group_name = :group"


def group_availability_report(spark: SparkSession, root: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """The availability report of one group, named as a bound SQL parameter.

    Membership is restricted to the group before any work, so the report
    never depends on other groups' customers.
    """
    t = Tables(spark, root)
    groups = spark.sql(GROUP_REPORT_SQL, args={"group": group}, groups=t.customer_groups)
    return av.availability_report(t.part_master, t.stock_levels, t.part_sourcing, t.supplier_master,
                                  t.order_lines, groups)


def availability_outbox(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                        output_root: str | None = None) -> DataFrame:
    """One message record per customer group for its dated report; nothing is sent."""
    t = Tables(spark, root)
    location = partition_path(reports_root(spark, "availability", output_root), as_of)
    return availability_outbox_of(availability_report(spark, root), t.customer_groups, as_of, location)


def availability_outbox_of(report: DataFrame, groups: DataFrame, as_of: dt.date, location: str) -> DataFrame:
    """Message records for an already computed availability report written to ``location``.

    Counts come from one aggregation of the report by group; groups with an
    empty report get zero counts through the left join from the group list.
    """
    counts = report.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_if(F.col("avail_05").isNull() | F.col("avail_adc").isNull()).alias("not_set_up_rows"),
        F.count_if(F.col("ordered_05").isNull() & F.col("ordered_adc").isNull()).alias("no_open_orders_rows"))
    day = date_stamp(F.lit(as_of), "short")
    return (groups.select("group_name").distinct()
            .join(counts, "group_name", "left")
            .select("group_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("report_rows", "not_set_up_rows", "no_open_orders_rows")],
                    F.concat(F.lit(location + "/group_name="), folder_value("group_name")).alias("attachment"),
                    F.concat(F.lit("Availability report "), F.col("group_name"), F.lit(" "), day).alias("subject"),
                    F.format_string(
                        "Availability report for %s on " + as_of.isoformat()
                        + ": %d parts, %d not set up in a report warehouse, %d without open orders.",
                        F.col("group_name"), F.coalesce("report_rows", F.lit(0)),
                        F.coalesce("not_set_up_rows", F.lit(0)),
                        F.coalesce("no_open_orders_rows", F.lit(0))).alias("body")))


def net_stock_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Side-by-side stock of warehouses 05 and ADC for every part."""
    t = Tables(spark, root)
    return av.net_stock(t.part_master, t.stock_levels)


def active_stock_parts(spark: SparkSession, root: str) -> DataFrame:
    """Parts whose combined stock activity in 05 and ADC is not zero."""
    t = Tables(spark, root)
    return av.active_parts(t.part_master, t.stock_levels)


def part_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Parts with description, primary supplier, supplier name and replacement code."""
    t = Tables(spark, root)
    return av.enrich_parts(t.part_master, t.part_sourcing, t.supplier_master)


def open_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Open order quantity per customer group, part and report warehouse."""
    t = Tables(spark, root)
    return av.open_order_totals(t.order_lines, t.customer_groups)


def availability_column_widths(spark: SparkSession, root: str) -> DataFrame:
    """Display width of each availability report column, per group."""
    widths = column_widths(availability_report(spark, root), by=["group_name"],
                           null_labels={"avail_05": av.NOT_SET_UP, "avail_adc": av.NOT_SET_UP})
    return widths.select("group_name", "column_name", "width")


def part_master_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Parts lacking a primary supplier, a known supplier, report stock or a description."""
    t = Tables(spark, root)
    return catalog.part_master_gaps(t.part_master, t.part_sourcing, t.supplier_master, t.stock_levels)


def orphan_part_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows of stock, sourcing and order tables naming parts missing from the part master."""
    t = Tables(spark, root)
    return catalog.orphan_part_references(t.part_master, stock_levels=t.stock_levels,
                                          part_sourcing=t.part_sourcing, order_lines=t.order_lines)


def order_lines_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Customer order lines with repeated extract rows removed."""
    return distinct_order_lines(Tables(spark, root).order_lines)


def weekly_part_demand(spark: SparkSession, root: str) -> DataFrame:
    """Lines and quantity per part and ISO week."""
    return demand.weekly_part_demand(Tables(spark, root).order_lines)


def top_ordered_parts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per warehouse, the parts with the largest open order quantity."""
    return demand.top_ordered_parts(Tables(spark, root).order_lines, k)


def ungrouped_open_order_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with open report-warehouse orders who are in no customer group."""
    t = Tables(spark, root)
    return demand.ungrouped_open_order_customers(t.order_lines, t.customer_groups)


def approx_distinct_customers_per_part(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per part."""
    return demand.distinct_customers_per_part(Tables(spark, root).order_lines)


def order_qty_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantity quantiles per warehouse."""
    return demand.quantity_quantiles(Tables(spark, root).order_lines)


def approx_hot_parts(spark: SparkSession, root: str) -> DataFrame:
    """Parts taking at least one percent of all order lines."""
    return demand.hot_parts(Tables(spark, root).order_lines)


def weekly_demand_forecast(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                           horizon: int = 4) -> DataFrame:
    """Smoothed weekly demand forecast per part for the weeks after ``as_of``."""
    return demand.weekly_demand_forecast(Tables(spark, root).order_lines, as_of, horizon)


def demand_forecast_backtest(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Whether the weekly forecast would have predicted the last ten weeks better than a plain mean."""
    return demand.forecast_backtest(Tables(spark, root).order_lines, as_of)


def open_order_aging(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open order lines per part, warehouse and age bucket on the run date."""
    return demand.open_order_aging(Tables(spark, root).order_lines, as_of)


def stock_cover_weeks(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                      history_weeks: int = 13) -> DataFrame:
    """Weeks of recent demand that stock in 05 and ADC covers, per part and warehouse."""
    t = Tables(spark, root)
    return demand.stock_cover(t.stock_levels, t.order_lines, as_of, history_weeks)


def order_line_delivery_plan(spark: SparkSession, root: str) -> DataFrame:
    """For every open order line, the stock and purchase orders that serve it and the week it is complete."""
    t = Tables(spark, root)
    return delivery.delivery_plan(t.order_lines, t.stock_levels, t.po_lines)
