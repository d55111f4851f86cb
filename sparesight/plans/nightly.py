"""The nightly planning run: every workflow for one date, written where planners pick it up.

Outputs, under ``output_root`` (default: ``reports`` in the shared folder):

- ``availability``: one CSV report per customer group, partitioned by run date
  and group, availability NULLs shown as ``Not set up``; a rerun for the date
  replaces that date's reports only.
- ``availability_outbox`` and ``replenishment_outbox``: message records for the date.
- ``replenishment``: the decision report per destination.
- ``order_entry`` (partitioned by batch) and ``order_rejects``: key-in lines and quarantine.
- ``promise_plan``, ``promise_skipped`` and the PO snapshot in ``po_snapshot``
  (a new complete version per run; readers take the newest).
- ``order_lines_clean``: the customer order lines without repeated extract rows,
  a new complete version per run.
- ``document_parts`` and ``document_outbox``: the dated match list of the document
  scan, and its message records.

The returned DataFrame lists each output with its location and row count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparesight.operators import availability as av
from sparesight.operators import identifiers as ids
from sparesight.operators import purchasing as pu
from sparesight.operators import replenishment as rp
from sparesight.operators.orders import distinct_order_lines
from sparesight.plans.availability import DEFAULT_AS_OF, availability_outbox_of, availability_report
from sparesight.plans.identifiers import scan_documents
from sparesight.plans.replenishment import replenishment_outbox_of
from sparesight.session import shared_dir
from sparesight.sources.sinks import partition_path, write_report, write_snapshot
from sparesight.sources.tables import Tables


def nightly_planning_run(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                         output_root: str | None = None) -> DataFrame:
    """Run and write every workflow for ``as_of``; return ``output, location, rows`` per output."""
    out = (output_root or shared_dir(spark) + "/reports").rstrip("/")
    shared_dir(spark)
    t = Tables(spark, root)
    written = []

    def record(name: str, location: str, df: DataFrame, csv: bool = False) -> None:
        reader = spark.read.schema(df.schema)
        rows = (reader.option("header", True).csv(location) if csv else reader.parquet(location)).count()
        written.append((name, location, rows))

    def write(name: str, df: DataFrame, by: Sequence[str] = (), csv: bool = False) -> str:
        location = write_report(df, f"{out}/{name}", as_of, by=by, fmt="csv" if csv else "parquet")
        record(name, location, df, csv)
        return location

    # The report, the decisions and the classified updates each feed several
    # outputs; they are computed once and kept in the shared folder.
    report = availability_report(spark, root).checkpoint()
    location = write("availability", av.label_not_set_up(report), by=["group_name"], csv=True)
    write("availability_outbox", availability_outbox_of(report, t.customer_groups, as_of, location))

    decided = rp.decide(t.replen_suggestions).checkpoint()
    location = write("replenishment", decided.select(
        *rp.DECISION_COLUMNS, F.coalesce("destination", F.lit("none")).alias("destination")), by=["destination"], csv=True)
    write("replenishment_outbox", replenishment_outbox_of(spark, decided, as_of, location))

    write("order_entry", pu.order_entry_lines(t.order_requests, as_of), by=["batch_id"])
    write("order_rejects", pu.order_request_rejects(t.order_requests, as_of))

    staged = pu.classify_promise_updates(t.promise_updates, t.po_lines, as_of)
    plan = pu.planned_updates(staged, as_of).checkpoint()
    write("promise_plan", plan)
    write("promise_skipped", pu.skipped_updates(staged))
    snapshot = pu.apply_updates(t.po_lines, pu.winning_updates(plan), pu.run_timestamp(as_of))
    record("po_snapshot", write_snapshot(snapshot, f"{out}/po_snapshot"), snapshot)

    lines = distinct_order_lines(t.order_lines)
    record("order_lines_clean", write_snapshot(lines, f"{out}/order_lines_clean"), lines)

    outbox = scan_documents(spark, t.part_docs, out, as_of)
    record("document_parts", partition_path(f"{out}/document_parts", as_of), ids.document_part_numbers(t.part_docs))
    record("document_outbox", partition_path(f"{out}/document_outbox", as_of), outbox)
    return spark.createDataFrame(written, "output string, location string, rows long")
