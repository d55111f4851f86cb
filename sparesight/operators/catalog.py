"""Master-data checks: gaps in the part master and references to unknown parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparesight.functions.fields import trim_blanks
from sparesight.operators.availability import REPORT_WAREHOUSES, primary_sourcing


def part_master_gaps(parts: DataFrame, sourcing: DataFrame, suppliers: DataFrame, stock: DataFrame,
                     warehouses: Sequence[str] = REPORT_WAREHOUSES) -> DataFrame:
    """One row per part and issue: ``no_primary_supplier``, ``unknown_supplier``,
    ``no_stock`` (no stock row in the report warehouses) and ``no_description``
    (NULL or only white space). Parts without issues give no row.

    Each check is a left join keyed by part on a pre-aggregated side; the
    issues of a part are built as an array and exploded, so there is no union
    and each input is scanned once.
    """
    known = suppliers.select(trim_blanks("supplier_id").alias("primary_supplier_id")).distinct() \
        .withColumn("known", F.lit(True))
    stocked = (stock.where(trim_blanks("warehouse").isin(list(warehouses)))
               .select("part_no").distinct().withColumn("stocked", F.lit(True)))
    checked = (parts.select("part_no", "description")
               .join(primary_sourcing(sourcing), "part_no", "left")
               .join(known, "primary_supplier_id", "left")
               .join(stocked, "part_no", "left"))
    issues = F.array(
        F.when(F.col("primary_supplier_id").isNull(), F.lit("no_primary_supplier")),
        F.when(F.col("primary_supplier_id").isNotNull() & F.col("known").isNull(), F.lit("unknown_supplier")),
        F.when(F.col("stocked").isNull(), F.lit("no_stock")),
        F.when(F.col("description").isNull() | F.col("description").rlike(r"^[\s ]*$"),
               F.lit("no_description")))
    return (checked.select("part_no", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")))


def orphan_part_references(parts: DataFrame, **tables: DataFrame) -> DataFrame:
    """Rows per table and part number of parts missing from the part master.

    Each table is counted per part first (partial aggregation absorbs hot
    parts), then anti-joined against the part master on exact text.
    """
    known = parts.select("part_no")
    out = None
    for name, df in tables.items():
        counted = (df.groupBy("part_no").agg(F.count(F.lit(1)).alias("rows"))
                   .join(known, "part_no", "left_anti")
                   .select(F.lit(name).alias("source_table"), "part_no", "rows"))
        out = counted if out is None else out.unionByName(counted)
    return out
