"""Folders of uploaded CSV files, processed end to end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparesight.operators import purchasing as pu
from sparesight.plans.availability import DEFAULT_AS_OF
from sparesight.schemas import ORDER_REQUEST_CSV, ORDER_REQUESTS, PROMISE_UPDATE_CSV, PROMISE_UPDATES
from sparesight.session import materialize
from sparesight.sources.files import read_batches, uploaded_files
from sparesight.sources.sinks import write_report, write_snapshot


def process_uploads(spark: SparkSession, order_path: str, promise_path: str, po_lines: DataFrame, output_root: str,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Turn order and promise-date files into key-in lines and a new PO snapshot.

    Written under ``output_root``: ``order_entry`` (key-in lines, a folder per
    file), ``po_snapshot`` (a new version with all accepted updates) and
    ``upload_rejects`` (rejected rows with file and reason). Returns the ledger,
    one row per file, files without rows included:
    ``kind, source_path, rows_read, accepted, rejected``.
    """
    out = output_root.rstrip("/")
    order_files, promise_files = uploaded_files(spark, order_path), uploaded_files(spark, promise_path)
    requests = materialize(read_batches(spark, order_path, ORDER_REQUEST_CSV, ORDER_REQUESTS, files=order_files))
    updates = materialize(read_batches(spark, promise_path, PROMISE_UPDATE_CSV, PROMISE_UPDATES, files=promise_files))

    write_report(pu.order_entry_lines(requests, as_of), f"{out}/order_entry", as_of, by=["batch_id"])
    staged = pu.classify_promise_updates(updates, po_lines, as_of)
    winners = pu.winning_updates(pu.planned_updates(staged, as_of))
    write_snapshot(pu.apply_updates(po_lines, winners, pu.run_timestamp(as_of)), f"{out}/po_snapshot")

    orders = pu.classify_order_requests(requests, as_of).select("batch_id", "seq", "reason")
    promises = staged.select("batch_id", "seq", F.when(F.col("stage") != "applied",
                                                       F.coalesce("skip_reason", "stage")).alias("reason"))
    rows = (_with_file(orders, order_files, "order")
            .unionByName(_with_file(promises, promise_files, "promise")))
    write_report(rows.where("reason IS NOT NULL"), f"{out}/upload_rejects", as_of)
    read = F.col("seq").isNotNull()
    return rows.groupBy("kind", "source_path").agg(
        F.count_if(read).alias("rows_read"), F.count_if(read & F.col("reason").isNull()).alias("accepted"),
        F.count_if(read & F.col("reason").isNotNull()).alias("rejected"))


def _with_file(rows: DataFrame, files: DataFrame, kind: str) -> DataFrame:
    """The rows of every file; a file without rows has one row with a NULL ``seq``."""
    return files.join(rows, "batch_id", "left").select(F.lit(kind).alias("kind"), "source_path", "seq", "reason")
