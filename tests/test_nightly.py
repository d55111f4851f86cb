"""The nightly run writes every output, and a rerun for the date gives the same outputs."""

import os

from sparesight.plans.nightly import nightly_planning_run
from sparesight.sources.sinks import read_snapshot
from tests.compare import data_dir


def test_nightly_run_writes_and_reruns(spark, scratch):
    root = data_dir("odd")
    first = {r.output: r.rows for r in nightly_planning_run(spark, root, output_root=scratch).collect()}
    again = {r.output: r.rows for r in nightly_planning_run(spark, root, output_root=scratch).collect()}
    assert first == again
    assert first["availability"] > 0 and first["replenishment"] > 0 and first["po_snapshot"] > 0
    groups = os.listdir(os.path.join(scratch, "availability", "run_date=2024-06-12"))
    assert any(g.startswith("group_name=") for g in groups)
    report = spark.read.option("header", True).csv(os.path.join(scratch, "availability"))
    assert report.where("avail_05 = 'Not set up' OR avail_adc = 'Not set up'").count() > 0
    clean = read_snapshot(spark, os.path.join(scratch, "order_lines_clean"))
    assert clean.count() == clean.select("order_no", "line_no").distinct().count()
