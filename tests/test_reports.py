"""Outbox records, the single-group report and both group fan-outs agree with the full reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparesight.plans import availability, replenishment
from tests.compare import data_dir

AS_OF = dt.date(2024, 6, 12)


def test_availability_outbox_counts_match_report(spark, scratch):
    root = data_dir("odd")
    report = availability.availability_report(spark, root)
    outbox = {r.group_name: r for r in availability.availability_outbox(spark, root, AS_OF, scratch).collect()}
    groups = {r.group_name for r in spark.read.parquet(f"{root}/customer_groups.parquet")
              .select("group_name").distinct().collect()}
    assert set(outbox) == groups
    per_group = {r.group_name: r["count"] for r in report.groupBy("group_name").count().collect()}
    for name, row in outbox.items():
        assert row.report_rows == per_group.get(name, 0)
        assert name in row.subject and "12-06-24" in row.subject and name in row.body
        assert row.attachment.endswith(f"/availability/run_date=2024-06-12/group_name={name}")
    not_set_up = report.where(F.col("avail_05").isNull() | F.col("avail_adc").isNull()).count()
    assert sum(r.not_set_up_rows for r in outbox.values()) == not_set_up


def test_replenishment_outbox_has_both_destinations(spark, scratch):
    root = data_dir("odd")
    outbox = {r.destination: r for r in replenishment.replenishment_outbox(spark, root, AS_OF, scratch).collect()}
    assert set(outbox) == {"South Africa", "UK"}
    decisions = replenishment.replenishment_decisions(spark, root)
    routed = decisions.where(F.col("reason") != "no_route").count()
    assert sum(r.lines for r in outbox.values()) == routed
    for r in outbox.values():
        assert r.lines == r.held + r.erased + r.shipped


def test_group_report_is_a_slice_of_the_full_report(spark):
    root = data_dir("sf0.001")
    full = availability.availability_report(spark, root).where(F.col("group_name") == "Southern Africa")
    one = availability.group_availability_report(spark, root, group="Southern Africa")
    assert sorted(full.collect()) == sorted(one.collect())
    assert availability.group_availability_report(spark, root, group="No Such Group").count() == 0


def test_every_row_meets_every_group_once(spark):
    from sparesight.operators.availability import for_each_group
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "part INT, note STRING")
    # A repeated name and a null name, as loose group tables can hold.
    groups = spark.createDataFrame([("North",), ("South",), ("South",), (None,), ("East West",)],
                                   "group_name STRING")
    repeated = for_each_group(rows, groups)
    assert repeated.columns == ["part", "note", "group_name"]
    expected = [(p, n, g) for p, n in [(1, "a"), (2, None), (3, "c")]
                for g in ["North", "South", None, "East West"]]
    key = lambda r: (r[0], r[1] or "", r[2] or "")
    assert sorted(map(tuple, repeated.collect()), key=key) == sorted(expected, key=key)
    empty = spark.createDataFrame([], "group_name STRING")
    assert for_each_group(rows, empty).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_group_without_customers_gets_every_part_and_no_orders(spark, scale):
    from sparesight.operators import availability as av
    from sparesight.sources.tables import Tables
    t = Tables(spark, data_dir(scale))
    tables = (t.part_master, t.stock_levels, t.part_sourcing, t.supplier_master, t.order_lines)
    # The data's groups plus a group nobody belongs to.
    groups = t.customer_groups.unionByName(
        spark.createDataFrame([("Nobody Here", "999999999")], "group_name STRING, customer_id STRING"))
    report = av.availability_report(*tables, groups)
    nobody = report.where(F.col("group_name") == "Nobody Here")
    assert nobody.count() == report.where(F.col("group_name") == "Southern Africa").count() > 0
    assert nobody.where(F.col("ordered_05").isNotNull() | F.col("ordered_adc").isNotNull()).count() == 0
