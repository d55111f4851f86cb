"""Old promise files are judged by the PO lines of their upload day and never overwrite later changes."""

import datetime as dt

from pyspark.sql import functions as F

from sparesight.operators import purchasing as pu
from sparesight.operators.batches import running_totals
from sparesight.plans.purchasing import work_off_backlog
from sparesight.schemas import PO_LINES, PROMISE_UPDATES
from sparesight.sources.sinks import read_snapshot
from sparesight.sources.tables import Tables
from tests.compare import data_dir


def day(n, month=3):
    return dt.datetime(2024, month, n, 12, tzinfo=dt.timezone.utc)


def test_outcomes_by_hand(spark, scratch):
    # made up for the test: lines open throughout, closed before and after the upload, and changed after it
    lines = [(1, 1, True, day(1)), (2, 1, False, day(1)), (3, 1, False, day(20)), (4, 1, True, day(20)), (5, 1, True, day(1))]
    po = spark.createDataFrame([(p, n, "s", "x", 1, o, 2401, 1, None, at) for p, n, o, at in lines], PO_LINES)
    # the upload day is in ISO week 10
    updates = [(7, i, "f", p, 1, 2420, 7, None) for i, p in enumerate([1, 2, 3, 4, 5, 9])]
    updates += [(8, 0, "g", 1, 1, 2421, 2, "later file"), (8, 1, "g", 5, 1, 2410, 2, "current week"), (6, 0, "h", 5, 1, 2430, 1, "earlier upload")]
    uploaded = F.when(F.col("batch_id") == 6, F.lit(dt.date(2024, 3, 4))).otherwise(F.lit(dt.date(2024, 3, 6)))
    found = work_off_backlog(spark.createDataFrame(updates, PROMISE_UPDATES).withColumn("uploaded_on", uploaded), po, scratch)
    assert {(r.batch_id, r.seq): r.outcome for r in found.collect()} == {
        (7, 0): "overtaken", (7, 2): "closed", (7, 3): "overtaken", (7, 4): "apply", (8, 0): "apply", (6, 0): "overtaken"}
    after = {r.po: r for r in read_snapshot(spark, f"{scratch}/po_snapshot").collect()}
    assert {p for p, r in after.items() if r.updated} == {1, 5} and len(after) == 5
    assert (after[5].prom_week, after[5].prom_day) == (2420, 5)
    assert after[1].note.startswith("later file ") and after[1].note.endswith("-20240306")


def test_one_upload_day_for_all_files_gives_the_plan_of_that_day(spark):
    t, as_of = Tables(spark, data_dir("odd")), dt.date(2024, 6, 12)
    unchanged = t.po_lines.withColumn("changed_at", F.lit(day(1)))
    kept = pu.backlog_updates(t.promise_updates.withColumn("uploaded_on", F.lit(as_of)), unchanged)
    plan = pu.promise_update_plan(t.promise_updates, unchanged, as_of)
    columns = ["batch_id", "seq", "po", "po_line", "new_week", "new_day", "comment"]
    assert sorted(kept.select(columns).collect()) == sorted(plan.select(columns).collect())
    winners = {(r.po, r.po_line): (r.w.batch_id, r.w.seq) for r in pu.winning_updates(plan).collect()}
    assert {(r.po, r.po_line): (r.batch_id, r.seq) for r in kept.where("outcome = 'apply'").collect()} == winners


def test_running_totals_of_one_large_group(spark):
    rows = spark.range(3000).selectExpr("id % 2 = 0 AND id > 10 AS g", "id % 7 AS a", "id AS b", "id % 5 AS v").repartition(6)
    found = running_totals(rows, ["g"], [F.desc("a"), F.asc("b")], "v").collect()
    for g in (True, False):
        total = 0
        for r in sorted((r for r in found if r.g == g), key=lambda r: (-r.a, r.b)):
            total += r.v
            assert r.so_far == total
