"""Streams over files landing one at a time: restarts, late and repeated deliveries, any batch order."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparesight.operators import identifiers as ids
from sparesight.operators import purchasing as pu
from sparesight.schemas import CLIP_EVENTS, PROMISE_UPDATES
from sparesight.sources.tables import Tables
from sparesight.streaming import jobs
from sparesight.streaming.sinks import UpsertLog, run_to_end
from tests.compare import data_dir, duck

AS_OF = dt.date(2024, 6, 12)


def land(spark, df, folder, name, part):
    """Write one landed file ``<name>-<part>.parquet`` into ``folder``."""
    table = df.toArrow()
    fields = [pa.field(f.name, pa.timestamp("us", tz="UTC")) if pa.types.is_timestamp(f.type) else f
              for f in table.schema]
    table = table.cast(pa.schema(fields))
    pq.write_table(table, os.path.join(folder, f"{name}-{part:03d}.parquet"))


def clip_rows(spark):
    def t(hour):
        return dt.datetime(2024, 3, 1, hour, 15)
    # Made-up captures: a late one (two hours before the previous), a repeated delivery, no match.
    rows = [(1, t(10), "d1", "purchasing", None, "PO 1234567890"),
            (2, t(11), "d1", "mail", None, "part 123 45 67-89"),
            (3, t(12), "d2", "browser", None, "no number"),
            (4, t(9), "d2", "mail", None, "part 100000013"),
            (2, t(11), "d1", "mail", None, "part 123 45 67-89"),
            (5, t(12), "d1", "mail", None, "again 1234567890")]
    return spark.createDataFrame(rows, CLIP_EVENTS)


def test_identifier_stream_restarts_without_repeats(spark, scratch):
    land_dir = os.path.join(scratch, "in")
    os.makedirs(land_dir)
    events = clip_rows(spark)
    batches = [events.where(F.col("event_id").isin(*ids_)) for ids_ in ([1, 2], [3, 4], [2, 5])]
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    log = UpsertLog(os.path.join(scratch, "hourly"), ["window_start", "kind"])
    for i, part in enumerate(batches):
        land(spark, part, land_dir, "clip_events", i)
        run_to_end(jobs.start_identifier_stream(spark, land_dir, out, ck))
        run_to_end(jobs.start_hourly_counts(spark, out, log, os.path.join(scratch, "ck_hourly")))
    got = sorted((r.event_id, r.kind, r.value) for r in spark.read.parquet(out).collect())
    assert got == [(1, "po", "1234567890"), (2, "part", "123456789     "), (4, "part", "100000013     "),
                   (5, "po", "1234567890")]
    hourly = {(r.window_start.hour, r.kind): r.events for r in log.read(spark).collect()}
    assert hourly == {(10, "po"): 1, (11, "part"): 1, (9, "part"): 1, (12, "po"): 1}


def test_worklist_stream_matches_batch(spark):
    root = data_dir("sf0.001")
    streamed = jobs.worklist_decision_stream(spark, root)
    from sparesight.plans.replenishment import worklist_decisions
    assert sorted(streamed.collect()) == sorted(worklist_decisions(spark, root).collect())


def test_promise_stream_independent_of_batch_order(spark, scratch):
    root = data_dir("odd")
    updates = spark.read.schema(PROMISE_UPDATES).parquet(f"{root}/promise_updates.parquet")
    po_lines = spark.read.parquet(f"{root}/po_lines.parquet")
    batch_ids = sorted({r.batch_id for r in updates.select("batch_id").distinct().collect()}, reverse=True)
    land_dir = os.path.join(scratch, "land")
    os.makedirs(land_dir)
    for b in batch_ids:
        os.symlink(f"{root}/po_lines.parquet", os.path.join(land_dir, "po_lines.parquet")) \
            if not os.path.exists(os.path.join(land_dir, "po_lines.parquet")) else None
    for i, b in enumerate(batch_ids):
        land(spark, updates.where(F.col("batch_id") == b), land_dir, "promise_updates", i)
        table = UpsertLog(os.path.join(scratch, "po"), ["po", "po_line"], fold_every=4)
        run_to_end(jobs.start_promise_updates(spark, land_dir, table, os.path.join(scratch, "ck"), AS_OF))
    streamed = table.read(spark).select(*pu.SNAPSHOT_COLUMNS)
    plan = pu.promise_update_plan(updates, po_lines, AS_OF)
    batch = pu.apply_updates(po_lines, pu.winning_updates(plan), pu.run_timestamp(AS_OF))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_order_request_stream_rerun_is_idempotent(spark):
    root = data_dir("odd")
    first = sorted(jobs.order_request_stream(spark, root).collect())
    again = sorted(jobs.order_request_stream(spark, root).collect())
    assert first == again
    con = duck(root)
    assert len(first) == con.sql("SELECT COUNT(*) FROM order_requests WHERE coalesce(pn, 0) > 0 "
                                 "AND CAST(trunc(qty) AS BIGINT) > 0").fetchall()[0][0]


def test_open_order_totals_stream_counts_repeats_once(spark, scratch):
    root = data_dir("odd")
    from sparesight.plans.availability import open_order_totals
    streamed = jobs.open_order_totals_stream(spark, root)
    assert sorted(streamed.collect()) == sorted(open_order_totals(spark, root).collect())


@pytest.mark.parametrize("name", ["document_part_numbers_stream", "desk_identifier_first_seen"])
def test_stream_jobs_run_on_extract(spark, name):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    assert df.count() > 0


def test_recognised_identifiers_batch_equals_stream_rule(spark):
    events = clip_rows(spark)
    batch = ids.recognised_identifiers(events.dropDuplicates(["event_id"]))
    assert batch.count() == 4


def test_captures_count_however_late_their_file_lands(spark, scratch):
    """Captures in three files, oldest last, give what one scan of all files gives."""
    rows = Tables(spark, data_dir("odd")).clip_events.orderBy(F.desc("ts")).toArrow()
    third = -(-rows.num_rows // 3)
    for part in range(3):
        land(spark, spark.createDataFrame(rows.slice(part * third, third).to_pandas(), CLIP_EVENTS), scratch,
             "clip_events", part)
        got = jobs.identifier_stream(spark, scratch)
    expected = ids.recognised_identifiers(Tables(spark, scratch).clip_events.dropDuplicates(["event_id"]))
    assert {r.event_id for r in got.collect()} == {r.event_id for r in expected.collect()}
    assert got.count() == expected.count() > 0
