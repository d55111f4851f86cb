"""Order entry fields and promise-date steps on rows built here, odd values included."""

import datetime as dt

import pytest

from sparesight.operators import purchasing as pu
from sparesight.schemas import ORDER_REQUESTS, PO_LINES, PROMISE_UPDATES

AS_OF = dt.date(2024, 6, 12)  # week code 2424


def test_order_entry_fields(spark):
    rows = [
        (1, 0, "a.csv", 123456789, 7.9, 2430, 3),      # kept, day kept
        (1, 1, "a.csv", 123456789, 2.0, 2425, 4),      # week <= cw + 1: date reset
        (1, 2, "a.csv", None, 2.0, 2430, 3),           # no part
        (1, 3, "a.csv", -5, 2.0, 2430, 3),             # bad part
        (1, 4, "a.csv", 42, 0.9, 2430, 3),             # qty truncates to 0
        (1, 5, "a.csv", 42, -3.5, 2430, 3),            # bad qty
        (1, 6, "a.csv", 42, 123456789.0, 2430, 7),     # overflowing qty keeps the last 8 digits, day capped
        (1, 7, "a.csv", 1234567890123456789, 1.0, 2426, -1),  # long part number, negative day loses its sign
        (1, 8, "a.csv", 42, None, 2430, 3),            # missing qty
        (2, 5, "b.csv", 42, 1.0, None, None),          # missing week and day count as 0
    ]
    df = spark.createDataFrame(rows, ORDER_REQUESTS)
    lines = {(r.batch_id, r.seq): r for r in pu.order_entry_lines(df, AS_OF).collect()}
    assert set(lines) == {(1, 0), (1, 1), (1, 6), (1, 7), (2, 5)}
    assert lines[(1, 0)].part_field == "000000000123456789" and lines[(1, 0)].qty_field == "00000007"
    assert (lines[(1, 0)].week_field, lines[(1, 0)].day_field) == ("2430", "3")
    assert (lines[(1, 1)].week_field, lines[(1, 1)].day_field) == ("0000", "0")
    assert lines[(1, 6)].qty_field == "23456789" and lines[(1, 6)].day_field == "5"
    assert lines[(1, 7)].part_field == "234567890123456789" and lines[(1, 7)].day_field == "1"
    assert [lines[k].position for k in [(1, 0), (1, 1), (1, 6), (1, 7)]] == [0, 1, 2, 3]
    assert lines[(2, 5)].position == 0 and lines[(2, 5)].week_field == "0000"
    rejects = {r.seq: r.reason for r in pu.order_request_rejects(df, AS_OF).collect()}
    assert rejects == {2: "no_part", 3: "bad_part", 4: "no_qty", 5: "bad_qty", 8: "no_qty"}
    summary = {r.batch_id: r for r in pu.order_request_batch_summary(df, AS_OF).collect()}
    assert (summary[1].rows, summary[1].kept, summary[1].rejected) == (9, 4, 5)
    assert (summary[1].date_reset, summary[1].day_capped) == (1, 1)


@pytest.fixture(scope="module")
def promise_case(spark):
    updates = [
        (1, 0, "p.csv", 1000000001, 1, 2430, 2, "late parts"),
        (1, 1, "p.csv", 1000000001, 1, 2431, 7, None),        # day capped, default comment
        (1, 2, "p.csv", 1000000002, 1, 2430, 3, "x" * 70),     # comment cut to 57
        (1, 3, "p.csv", 1000000003, 1, 2430, 3, "dup"),        # repeated below: both dropped
        (1, 4, "p.csv", 1000000001, 2, 2420, 3, "past"),       # past week
        (1, 5, "p.csv", 1000000003, 1, 2430, 3, "dup"),
        (1, 6, "p.csv", 1000000004, 1, 2424, 3, "current"),    # current week: not applied
        (1, 7, "p.csv", 1000000005, 1, 2430, 3, "closed"),     # closed line
        (1, 8, "p.csv", 1000000099, 1, 2430, 3, "unknown"),    # unknown line
        (1, 9, "p.csv", 1000000001, 1, 2432, 1, "again"),
        (1, 10, "p.csv", None, 1, 2430, 3, "stop"),            # zero PO: stops the file
        (1, 11, "p.csv", 1000000002, 1, 2440, 3, "after stop"),
        (2, 0, "q.csv", 1000000002, 1, 2435, 4, "second file"),
    ]
    lines = [(1000000000 + i, 1, "S", "100000001", 5, i != 5, 2420, 1, "n", dt.datetime(2024, 1, 1))
             for i in range(1, 6)]
    return spark.createDataFrame(updates, PROMISE_UPDATES), spark.createDataFrame(lines, PO_LINES)


def test_promise_plan_steps(promise_case):
    updates, po_lines = promise_case
    plan = {(r.batch_id, r.seq): r for r in pu.promise_update_plan(updates, po_lines, AS_OF).collect()}
    assert set(plan) == {(1, 0), (1, 1), (1, 2), (1, 9), (2, 0)}
    assert plan[(1, 1)].new_day == 5
    assert plan[(1, 1)].comment == "Promise updated.".ljust(57) + "-20240612"
    assert plan[(1, 2)].comment == "x" * 57 + "-20240612"
    assert all(len(r.comment) == 66 for r in plan.values())
    assert [plan[k].run for k in [(1, 0), (1, 1), (1, 2), (1, 9)]] == [1, 1, 2, 3]
    skipped = {r.seq: r.reason for r in pu.promise_updates_skipped(updates, po_lines, AS_OF).collect()}
    assert skipped == {7: "closed", 8: "unknown"}
    summary = {r.batch_id: r for r in pu.promise_run_summary(updates, po_lines, AS_OF).collect()}
    s = summary[1]
    assert (s.rows_read, s.duplicates, s.past, s.stopped, s.current_week, s.applied, s.skipped) == \
        (12, 2, 1, 2, 1, 4, 2)


def test_promise_apply_and_log(promise_case):
    updates, po_lines = promise_case
    plan = pu.promise_update_plan(updates, po_lines, AS_OF)
    snap = {r.po: r for r in pu.apply_updates(po_lines, pu.winning_updates(plan), pu.run_timestamp(AS_OF))
            .collect()}
    assert (snap[1000000001].prom_week, snap[1000000001].prom_day, snap[1000000001].updated) == (2432, 1, True)
    assert snap[1000000002].prom_week == 2435
    assert snap[1000000003].updated is False and snap[1000000003].prom_week == 2420
    twice = pu.apply_updates(pu.apply_updates(po_lines, pu.winning_updates(plan), pu.run_timestamp(AS_OF))
                             .drop("updated"), pu.winning_updates(plan), pu.run_timestamp(AS_OF))
    assert sorted(r.prom_week for r in twice.collect()) == sorted(r.prom_week for r in snap.values())
    log = {(r.batch_id, r.seq): r for r in pu.promise_change_log(plan, po_lines).collect()}
    assert (log[(1, 0)].old_week, log[(1, 0)].old_day) == (2420, 1)
    assert (log[(1, 1)].old_week, log[(1, 1)].old_day) == (2430, 2)
    assert (log[(1, 9)].old_week, log[(1, 9)].new_week) == (2431, 2432)
    assert (log[(2, 0)].old_week, log[(2, 0)].new_week) == (2430, 2435)
