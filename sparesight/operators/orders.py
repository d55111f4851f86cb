"""Customer order lines: de-duplication and the open-order filter.

Order extracts overlap, so the same order line can arrive more than once with
identical values. Every measure counts each ``(order_no, line_no)`` once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparesight.functions.fields import trim_blanks

REPORT_WAREHOUSES = ("05", "ADC")
OPEN_STATUSES = ("2", "7")
ORDER_LINE_KEY = ("order_no", "line_no")


def distinct_order_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(order_no, line_no)``.

    Repeated rows of an order line are identical in every column, so the
    distinct rows of any projection that keeps the line key are exactly one
    per line. ``distinct`` runs as a hash aggregation with map-side
    de-duplication (``dropDuplicates`` on the key would keep ``first`` of
    the other columns and fall back to a sort-based aggregation). Select
    only the needed columns before calling it.
    """
    return lines.distinct()


def open_order_lines(lines: DataFrame, warehouses: Sequence[str] | None = REPORT_WAREHOUSES,
                     statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Lines with an open status, optionally in given warehouses; codes are trimmed.

    Adds ``wh`` (trimmed warehouse). The predicates are plain column
    comparisons, so they run inside the scan's code-generated stage.
    """
    out = lines.withColumn("wh", trim_blanks("warehouse"))
    cond = trim_blanks("status").isin(list(statuses))
    if warehouses is not None:
        cond = cond & F.col("wh").isin(list(warehouses))
    return out.where(cond)


def group_members(groups: DataFrame) -> DataFrame:
    """Customer group membership with trimmed customer ids, one row per pair."""
    return (groups.select("group_name", trim_blanks("customer_id").alias("cust"))
            .dropDuplicates(["group_name", "cust"]))
