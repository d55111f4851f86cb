"""Availability report: what each customer group can get from warehouses 05 and ADC.

The report lists, for every customer group and every active part of the
listed suppliers, the part's description, supplier, replacement code, and per
warehouse the available, in-transit and open ordered quantity.

Plan shape: stock is pivoted once into side-by-side warehouse columns with a
conditional aggregate keyed by part (one shuffle, partial aggregation), the
primary sourcing row is joined by part, open order lines are filtered,
de-duplicated on the line key and summed per group and part, and the small
group names are attached by exploding a size-checked literal list of names
(no join), or by a bucketed equi-join when there are too many names to list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparesight.functions.fields import replacement_code, trim_blanks
from sparesight.operators.orders import (OPEN_STATUSES, REPORT_WAREHOUSES, distinct_order_lines,
                                         group_members, open_order_lines)

# Suppliers whose parts appear in the availability report.
REPORT_SUPPLIERS = ("31000", "31137", "31274", "31411", "31548", "31685")
PRIMARY_SCOPE = "****"
PRIMARY_PRIORITY = "1"
NOT_SET_UP = "Not set up"
# Buckets over which customer group names are spread to meet the parts.
GROUP_BUCKETS = 8


def _suffix(warehouse: str) -> str:
    return warehouse.strip().lower()


def stock_by_warehouse(stock: DataFrame, warehouses: Sequence[str] = REPORT_WAREHOUSES) -> DataFrame:
    """One row per part with stock in any given warehouse, warehouses side by side.

    Columns ``on_hand_X``, ``avail_X`` (on hand minus reserved), ``in_transit_X``
    for each warehouse X, NULL without a row there, and ``activity``: the sum of
    on hand, reserved and in transit over those rows, NULL counted as 0.
    A part has at most one stock row per warehouse.
    """
    wh = trim_blanks("warehouse")
    aggs = []
    for w in warehouses:
        s = _suffix(w)
        hit = wh == F.lit(w)
        aggs += [F.max(F.when(hit, F.col("on_hand"))).alias(f"on_hand_{s}"),
                 F.max(F.when(hit, F.col("on_hand") - F.col("reserved"))).alias(f"avail_{s}"),
                 F.max(F.when(hit, F.col("in_transit"))).alias(f"in_transit_{s}")]
    activity = (F.coalesce("on_hand", F.lit(0)) + F.coalesce("reserved", F.lit(0))
                + F.coalesce("in_transit", F.lit(0)))
    aggs.append(F.sum(activity).cast("long").alias("activity"))
    return (stock.where(wh.isin(list(warehouses)))
            .groupBy("part_no").agg(*aggs))


def net_stock(parts: DataFrame, stock: DataFrame,
              warehouses: Sequence[str] = REPORT_WAREHOUSES) -> DataFrame:
    """Every part of the part master with its side-by-side warehouse stock."""
    cols = [f"{m}_{_suffix(w)}" for w in warehouses for m in ("on_hand", "avail", "in_transit")]
    return (parts.select("part_no")
            .join(stock_by_warehouse(stock, warehouses), "part_no", "left")
            .select("part_no", *cols))


def active_parts(parts: DataFrame, stock: DataFrame,
                 warehouses: Sequence[str] = REPORT_WAREHOUSES) -> DataFrame:
    """Parts of the part master whose summed stock activity is not zero.

    Negative quantities can cancel positive ones, hiding the part.
    """
    return (stock_by_warehouse(stock, warehouses)
            .where(F.col("activity") != 0)
            .join(parts.select("part_no"), "part_no", "left_semi")
            .select("part_no", "activity"))


def primary_sourcing(sourcing: DataFrame) -> DataFrame:
    """The primary supplier per part: scope ``****``, priority ``1``, trimmed id.

    Other scopes and priorities never count. Sourcing rows are unique per
    part, scope and priority, so this is at most one row per part and needs
    no aggregation: it is a filter that runs inside the scan's stage.
    """
    return (sourcing
            .where((trim_blanks("scope") == PRIMARY_SCOPE) & (trim_blanks("priority") == PRIMARY_PRIORITY))
            .select("part_no", trim_blanks("supplier_id").alias("primary_supplier_id")))


def supplier_names(suppliers: DataFrame) -> DataFrame:
    """Supplier names keyed by trimmed id, names as stored."""
    return suppliers.select(trim_blanks("supplier_id").alias("primary_supplier_id"), "supplier_name")


def enrich_parts(parts: DataFrame, sourcing: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each part with description, primary supplier, supplier name and replacement code."""
    return (parts.select("part_no", "description",
                         replacement_code("repl_a", "repl_b").alias("repl_code"))
            .join(primary_sourcing(sourcing), "part_no", "left")
            .join(supplier_names(suppliers), "primary_supplier_id", "left")
            .select("part_no", "description", "primary_supplier_id", "supplier_name", "repl_code"))


def grouped_open_lines(lines: DataFrame, groups: DataFrame,
                       warehouses: Sequence[str] = REPORT_WAREHOUSES,
                       statuses: Sequence[str] = OPEN_STATUSES, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct open lines of grouped customers, one row per group and line, with the columns ``keep``.

    Lines of customers in no group are dropped by a semi join against the
    (small, size-checked by the planner) membership before the line
    de-duplication shuffle; a customer in two groups counts in both.
    """
    members = group_members(groups)
    open_lines = (open_order_lines(lines, warehouses, statuses)
                  .withColumn("cust", trim_blanks("customer_id"))
                  .join(members.select("cust"), "cust", "left_semi")
                  .select("order_no", "line_no", "part_no", "wh", "cust", "qty", *keep))
    return distinct_order_lines(open_lines).join(members, "cust")


def open_order_totals(lines: DataFrame, groups: DataFrame,
                      warehouses: Sequence[str] = REPORT_WAREHOUSES,
                      statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Open order quantity per customer group, part and trimmed warehouse.

    Output: ``group_name, part_no, warehouse, lines, ordered_qty`` (NULL when
    every quantity is NULL).
    """
    return (grouped_open_lines(lines, groups, warehouses, statuses)
            .groupBy("group_name", "part_no", F.col("wh").alias("warehouse"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("ordered_qty")))


def group_order_columns(lines: DataFrame, groups: DataFrame, warehouses: Sequence[str] = REPORT_WAREHOUSES,
                        statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Open ordered quantity per group and part with warehouses side by side (``ordered_X``),
    in one aggregation."""
    return (grouped_open_lines(lines, groups, warehouses, statuses)
            .groupBy("group_name", "part_no")
            .agg(*[F.sum(F.when(F.col("wh") == w, F.col("qty"))).alias(f"ordered_{_suffix(w)}")
                   for w in warehouses]))


REPORT_COLUMNS = ("group_name", "part_no", "description", "supplier_name", "avail_05", "avail_adc",
                  "in_transit_05", "in_transit_adc", "repl_code", "ordered_05", "ordered_adc")


def report_parts(parts: DataFrame, stock: DataFrame, sourcing: DataFrame, suppliers: DataFrame,
                 warehouses: Sequence[str] = REPORT_WAREHOUSES,
                 report_suppliers: Sequence[str] = REPORT_SUPPLIERS) -> DataFrame:
    """Parts that enter the report, with every column that does not depend on the group."""
    listed = primary_sourcing(sourcing).where(F.col("primary_supplier_id").isin(list(report_suppliers)))
    stock_cols = stock_by_warehouse(stock, warehouses).where(F.col("activity") != 0)
    return (parts.select("part_no", "description", replacement_code("repl_a", "repl_b").alias("repl_code"))
            .join(listed, "part_no")
            .join(stock_cols, "part_no")
            .join(supplier_names(suppliers), "primary_supplier_id", "left"))


def availability_report(parts: DataFrame, stock: DataFrame, sourcing: DataFrame, suppliers: DataFrame,
                        lines: DataFrame, groups: DataFrame,
                        warehouses: Sequence[str] = REPORT_WAREHOUSES,
                        statuses: Sequence[str] = OPEN_STATUSES,
                        report_suppliers: Sequence[str] = REPORT_SUPPLIERS) -> DataFrame:
    """The availability report rows for every customer group and qualifying part.

    A part qualifies when its primary supplier is listed and its stock
    activity in the report warehouses is not zero. Every group gets every
    qualifying part; only the ordered columns differ between groups.
    """
    base = report_parts(parts, stock, sourcing, suppliers, warehouses, report_suppliers)
    ordered = group_order_columns(lines, groups, warehouses, statuses)
    report = for_each_group(base, groups).join(ordered, ["group_name", "part_no"], "left")
    return report.select("group_name", F.col("part_no").try_cast("long").alias("part_no"), "description",
                         "supplier_name", "avail_05", "avail_adc", "in_transit_05", "in_transit_adc",
                         "repl_code", "ordered_05", "ordered_adc")


def for_each_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Repeat every row once per distinct customer group name (column ``group_name``).

    The result's size is rows times groups by definition. Names are dealt to
    ``GROUP_BUCKETS`` buckets, every row is repeated once per bucket and meets
    the names of that bucket in an equi-join, whatever the number of names.
    """
    names = (groups.select(F.col("group_name").cast("string").alias("group_name")).distinct()
             .withColumn("_bucket", F.pmod(F.xxhash64("group_name"), F.lit(GROUP_BUCKETS))))
    buckets = F.sequence(F.lit(0).cast("long"), F.lit(GROUP_BUCKETS - 1).cast("long"))
    return rows.withColumn("_bucket", F.explode(buckets)).join(names, "_bucket").drop("_bucket")


def label_not_set_up(report: DataFrame, cols: Sequence[str] = ("avail_05", "avail_adc"),
                     label: str = NOT_SET_UP) -> DataFrame:
    """Show NULL availability as a label, as written reports do; other NULLs stay."""
    return report.select(*[F.coalesce(F.col(c).cast("string"), F.lit(label)).alias(c) if c in cols
                           else F.col(c) for c in report.columns])
