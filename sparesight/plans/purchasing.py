"""Purchasing jobs: order entry from uploaded requests and promise-date updates of PO lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sparesight.operators import purchasing as pu
from sparesight.plans.availability import DEFAULT_AS_OF
from sparesight.session import materialize
from sparesight.sources.sinks import write_snapshot
from sparesight.sources.tables import Tables


def order_entry_lines(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Key-in fields of valid order requests, numbered per file."""
    return pu.order_entry_lines(Tables(spark, root).order_requests, as_of)


def order_request_rejects(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Order requests that cannot be keyed in, with the reason."""
    return pu.order_request_rejects(Tables(spark, root).order_requests, as_of)


def order_request_batch_summary(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per order request file: rows read, kept, rejected, reset and capped."""
    return pu.order_request_batch_summary(Tables(spark, root).order_requests, as_of)


def promise_update_plan(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """PO line updates to apply, in file order."""
    t = Tables(spark, root)
    return pu.promise_update_plan(t.promise_updates, t.po_lines, as_of)


def promise_updates_skipped(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Due updates skipped because the PO line is closed or unknown."""
    t = Tables(spark, root)
    return pu.promise_updates_skipped(t.promise_updates, t.po_lines, as_of)


def promise_run_summary(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per promise file: rows read, dropped at each step, applied and skipped."""
    t = Tables(spark, root)
    return pu.promise_run_summary(t.promise_updates, t.po_lines, as_of)


def promise_update_apply(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """New snapshot of every PO line after the planned updates; the last update wins."""
    t = Tables(spark, root)
    plan = pu.promise_update_plan(t.promise_updates, t.po_lines, as_of)
    return pu.apply_updates(t.po_lines, pu.winning_updates(plan), pu.run_timestamp(as_of))


def promise_change_log(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every applied update with the promised week and day before and after it."""
    t = Tables(spark, root)
    plan = pu.promise_update_plan(t.promise_updates, t.po_lines, as_of)
    return pu.promise_change_log(plan, t.po_lines)


def supplier_promise_slippage(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per supplier, how far the uploaded promise-date files moved its PO lines."""
    return pu.supplier_slippage(promise_change_log(spark, root, as_of), Tables(spark, root).po_lines)


def work_off_backlog(updates: DataFrame, po_lines: DataFrame, output_root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Work off promise-date files that were left lying, and write the new PO snapshot to ``po_snapshot``.

    ``updates`` are promise updates with the day each file was uploaded in
    ``uploaded_on``. Each is judged by the PO lines as they stood on that day,
    and never overwrites a later change. Returns every update that was due then,
    with its ``outcome``.
    """
    judged = materialize(pu.backlog_updates(updates, po_lines))
    winners = pu.winning_updates(judged.where("outcome = 'apply'"))
    write_snapshot(pu.apply_updates(po_lines, winners, pu.run_timestamp(as_of)), f"{output_root.rstrip('/')}/po_snapshot")
    return judged.drop("comment")
