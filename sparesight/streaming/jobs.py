"""Streaming jobs over tables landing as files in an extract folder.

Every ``start_*`` function starts a query and returns it; the stream keeps
its checkpoint and output in the given folders. The ``(spark, root)`` jobs
run the stream over everything available, under a folder of the shared
work area keyed by the input, and return the output table; running them
again resumes from the checkpoint and processes only new files.

Clipboard captures count however late they arrive. No watermark drops them,
so the keys of captures already seen stay in the state store; RocksDB keeps
them on disk. ``max_files_per_trigger`` bounds how much one micro-batch reads.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparesight.functions.fields import trim_blanks
from sparesight.operators import identifiers as ids
from sparesight.operators import purchasing as pu
from sparesight.operators import replenishment as rp
from sparesight.operators.availability import for_each_group
from sparesight.operators.availability_changes import CHANGE_COLUMNS, VALUES, report_changes
from sparesight.operators.orders import OPEN_STATUSES, REPORT_WAREHOUSES, group_members, open_order_lines
from sparesight.plans.availability import DEFAULT_AS_OF
from sparesight.session import job_dir, materialize
from sparesight.sources.tables import Tables, stream_table
from sparesight.streaming.sinks import UpsertLog, run_to_end, start_append, start_batches, start_upsert

IDENTIFIER_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("desk", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType())])


def unique_events(events: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a capture, whenever they arrive."""
    return events.dropDuplicates(["event_id"])


# Identifiers recognised in the clipboard stream.

def start_identifier_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, **trigger):
    """Append each recognised PO or part number once to ``out``."""
    rows = ids.recognised_identifiers(unique_events(stream_table(spark, root, "clip_events", max_files_per_trigger)))
    return start_append(rows, out, checkpoint, **trigger)


def identifier_stream(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers recognised in the clipboard stream, in paste form, one row per event."""
    base = job_dir(spark, "identifier_stream", root)
    run_to_end(start_identifier_stream(spark, root, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema(IDENTIFIER_SCHEMA).parquet(f"{base}/out")


def identifier_rows_stream(spark: SparkSession, path: str) -> DataFrame:
    """The identifier table read back as a stream, for the aggregations built on it."""
    return spark.readStream.schema(IDENTIFIER_SCHEMA).parquet(path)


def start_hourly_counts(spark: SparkSession, identifiers_path: str, log: UpsertLog, checkpoint: str,
                        **trigger):
    """Count recognised events per hour of capture and kind, however late it arrives."""
    counts = (identifier_rows_stream(spark, identifiers_path)
              .groupBy(F.window("ts", "1 hour"), "kind").agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("window.start").alias("window_start"), "kind", "events"))
    return start_upsert(counts, log, checkpoint, **trigger)


def identifier_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts of recognised PO and part numbers, each event in the hour of its capture."""
    identifier_stream(spark, root)
    ident = job_dir(spark, "identifier_stream", root)
    base = job_dir(spark, "identifier_counts_hourly", root)
    log = UpsertLog(f"{base}/log", ["window_start", "kind"])
    run_to_end(start_hourly_counts(spark, f"{ident}/out", log, f"{base}/checkpoint"))
    return log.read(spark).select("window_start", "kind", F.col("events").cast("long"))


def start_desk_first_seen(spark: SparkSession, identifiers_path: str, log: UpsertLog, checkpoint: str, **trigger):
    """Per desk and number: first and last capture and the number of captures."""
    seen = (identifier_rows_stream(spark, identifiers_path)
            .groupBy("desk", "kind", "value")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("captures")))
    return start_upsert(seen, log, checkpoint, **trigger)


def desk_identifier_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Each number recognised per desk with first and last capture time and capture count."""
    identifier_stream(spark, root)
    ident = job_dir(spark, "identifier_stream", root)
    base = job_dir(spark, "desk_identifier_first_seen", root)
    log = UpsertLog(f"{base}/log", ["desk", "kind", "value"])
    run_to_end(start_desk_first_seen(spark, f"{ident}/out", log, f"{base}/checkpoint"))
    return log.read(spark).select("desk", "kind", "value", "first_ts", "last_ts", F.col("captures").cast("long"))


# Worklist decisions as planners copy lines from the replenishment screen.

def start_worklist_decisions(spark: SparkSession, root: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, **trigger):
    """Decide each copied suggestion line against the static suggestion run."""
    suggestions = Tables(spark, root).replen_suggestions
    first = rp.first_decision_per_part(rp.decisions(suggestions))
    events = unique_events(stream_table(spark, root, "clip_events", max_files_per_trigger).where(F.col("screen") == "replenishment"))
    worklist = events.select("event_id", F.trim("supplier").alias("supplier"),
                             rp.worklist_lines_pn().alias("pn"))
    decided = (worklist.join(first, ["supplier", "pn"], "left")
               .select("event_id", "supplier", "pn", "seq",
                       F.coalesce("reason", F.lit("no_data")).alias("reason"),
                       F.coalesce("action", F.lit("hold")).alias("action"), "mode"))
    return start_append(decided, out, checkpoint, **trigger)


def worklist_decision_stream(spark: SparkSession, root: str) -> DataFrame:
    """Decisions for copied suggestion lines, appended once per capture."""
    base = job_dir(spark, "worklist_decision_stream", root)
    run_to_end(start_worklist_decisions(spark, root, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select("event_id", "supplier", "pn", "seq", "reason", "action", "mode")


# Documents as they are received.

def start_document_scan(spark: SparkSession, root: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, **trigger):
    """Append the part-number matches of each received document once."""
    return start_append(ids.document_part_numbers(stream_table(spark, root, "part_docs", max_files_per_trigger)), out, checkpoint,
                        **trigger)


def document_part_numbers_stream(spark: SparkSession, root: str) -> DataFrame:
    """Part numbers of documents processed as they are received."""
    base = job_dir(spark, "document_part_numbers_stream", root)
    run_to_end(start_document_scan(spark, root, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select("doc_id", "position", "raw_match", "part_no")


# Open order totals kept current while order lines arrive.

def start_open_order_totals(spark: SparkSession, root: str, log: UpsertLog, checkpoint: str,
                            max_files_per_trigger: int | None = None, **trigger):
    """Totals per group, part and warehouse; repeated deliveries of a line count once.

    The line key is kept in the state store for as long as lines can repeat,
    which has no time bound here; a RocksDB state store keeps it on disk.
    """
    members = group_members(Tables(spark, root).customer_groups)
    lines = (open_order_lines(stream_table(spark, root, "order_lines", max_files_per_trigger), REPORT_WAREHOUSES, OPEN_STATUSES)
             .select("order_no", "line_no", "part_no", "wh", trim_blanks("customer_id").alias("cust"), "qty")
             .join(members.select("cust").distinct(), "cust", "left_semi")
             .dropDuplicates(["order_no", "line_no"]))
    totals = (lines.join(members, "cust")
              .groupBy("group_name", "part_no", F.col("wh").alias("warehouse"))
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("ordered_qty")))
    return start_upsert(totals, log, checkpoint, **trigger)


def open_order_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Open order totals maintained from a stream of order lines."""
    base = job_dir(spark, "open_order_totals_stream", root)
    log = UpsertLog(f"{base}/log", ["group_name", "part_no", "warehouse"])
    run_to_end(start_open_order_totals(spark, root, log, f"{base}/checkpoint"))
    return log.read(spark).select("group_name", "part_no", "warehouse", F.col("lines").cast("long"),
                                  F.col("ordered_qty").cast("long"))


# Order request files turned into key-in lines.

def start_order_requests(spark: SparkSession, root: str, out: str, checkpoint: str,
                         as_of: dt.date = DEFAULT_AS_OF, max_files_per_trigger: int | None = None, **trigger):
    """Key-in lines per arriving file, written per batch so a replay overwrites its own output."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        (pu.order_entry_lines(batch, as_of).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))
    return start_batches(stream_table(spark, root, "order_requests", max_files_per_trigger), handle, checkpoint, **trigger)


def order_request_stream(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Key-in lines of order request files as they arrive."""
    base = job_dir(spark, "order_request_stream", root)
    run_to_end(start_order_requests(spark, root, f"{base}/out", f"{base}/checkpoint", as_of))
    return (spark.read.parquet(f"{base}/out")
            .select(F.col("batch_id").cast("long"), *pu.ENTRY_COLUMNS[1:]))


# Promise-date files merged into the PO snapshot.

def po_table(path: str) -> UpsertLog:
    """The PO lines with every update applied so far, kept as a base and small change sets."""
    return UpsertLog(path, ["po", "po_line"])


def initial_snapshot(po_lines: DataFrame) -> DataFrame:
    """The starting PO snapshot: lines as stored, no update applied yet."""
    return po_lines.select(*[c for c in po_lines.columns], F.lit(False).alias("updated"),
                           F.lit(None).cast("long").alias("_won_batch"), F.lit(None).cast("long").alias("_won_seq"))


def changed_lines(snapshot: DataFrame, plan: DataFrame, changed_at: dt.datetime) -> DataFrame:
    """The lines of a snapshot that planned updates change, with their new values.

    An update replaces a line's values only if its ``(batch_id, seq)`` is greater
    than that of the update already applied, so the result does not depend on
    the order batches arrive in, and applying a plan twice changes nothing.
    """
    newer = F.col("_won_batch").isNull() | (F.struct("w.batch_id", "w.seq") > F.struct("_won_batch", "_won_seq"))
    return (snapshot.join(pu.winning_updates(plan), ["po", "po_line"]).where(newer)
            .select("po", "po_line", "supplier_id", "part_no", "order_qty", "is_open",
                    F.col("w.new_week").alias("prom_week"), F.col("w.new_day").alias("prom_day"), F.col("w.comment").alias("note"),
                    F.lit(changed_at).alias("changed_at"), F.lit(True).alias("updated"),
                    F.col("w.batch_id").alias("_won_batch"), F.col("w.seq").alias("_won_seq")))


def start_promise_updates(spark: SparkSession, root: str, table: UpsertLog, checkpoint: str,
                          as_of: dt.date = DEFAULT_AS_OF, max_files_per_trigger: int | None = None, **trigger):
    """Plan each arriving promise file and write the PO lines that it changes into ``table``."""
    po_lines = Tables(spark, root).po_lines
    changed_at = pu.run_timestamp(as_of)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        if not table.has_rows(session, before=epoch_id):
            table.write_base(initial_snapshot(po_lines), epoch_id)
        plan = pu.promise_update_plan(batch, po_lines, as_of)
        # a replayed micro-batch starts from the state before its own changes
        table.write_batch(changed_lines(table.read(session, before=epoch_id), plan, changed_at), epoch_id)
    return start_batches(stream_table(spark, root, "promise_updates", max_files_per_trigger), handle, checkpoint, **trigger)


def promise_update_stream(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The PO snapshot after every promise file that has arrived."""
    base = job_dir(spark, "promise_update_stream", root)
    table = po_table(f"{base}/po_lines")
    run_to_end(start_promise_updates(spark, root, table, f"{base}/checkpoint", as_of))
    snapshot = table.read(spark) if table.has_rows(spark) else initial_snapshot(Tables(spark, root).po_lines)
    return snapshot.select(*pu.SNAPSHOT_COLUMNS)


# The availability report kept current, with its changes day by day.

@dataclass(frozen=True)
class AvailabilityFeed:
    """The order lines and stock counts received so far, and the report changes of every group and part."""

    lines: UpsertLog
    stock: UpsertLog
    changes: UpsertLog

    @classmethod
    def under(cls, path: str) -> AvailabilityFeed:
        return cls(UpsertLog(f"{path}/lines", ["order_no", "line_no"]), UpsertLog(f"{path}/stock", ["part_no", "warehouse"]),
                   UpsertLog(f"{path}/changes", ["group_name", "part_no"]))

    def read_changes(self, spark: SparkSession) -> DataFrame:
        """Every change of a report row, by day."""
        found = self.changes.read(spark).select("group_name", "part_no", F.inline("changes"))
        return found.select(*[F.col(c).try_cast("long").alias(c) if c == "part_no" else c for c in CHANGE_COLUMNS])

    def read_report(self, spark: SparkSession) -> DataFrame:
        """The report as it stands: the values after the last change of each row that was not removed."""
        last = F.element_at(F.array_sort("changes"), -1)
        return (self.changes.read(spark).where(F.size("changes") > 0).withColumn("last", last).where("last.change != 'removed'")
                .select("group_name", F.col("part_no").try_cast("long").alias("part_no"), *[F.col(f"last.{c}") for c in VALUES]))


def start_availability_feed(spark: SparkSession, root: str, feed: AvailabilityFeed, checkpoint: str,
                            max_files_per_trigger: int | None = None, **trigger):
    """Work out the report changes of the parts that arriving order lines and stock counts name; other parts stay as they are."""
    t = Tables(spark, root)
    arrived = (stream_table(spark, root, "order_lines", max_files_per_trigger).select(F.struct("*").alias("line"))
               .unionByName(stream_table(spark, root, "stock_levels", max_files_per_trigger).select(F.struct("*").alias("count")),
                            allowMissingColumns=True))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        batch = materialize(batch)
        # deliveries of one line or count are equal
        feed.lines.write_batch(batch.where("line IS NOT NULL").select("line.*").distinct(), epoch_id)
        feed.stock.write_batch(batch.where("count IS NOT NULL").select("count.*").distinct(), epoch_id)
        named = batch.select(F.coalesce("line.part_no", "count.part_no").alias("part_no")).distinct()
        lines, stock = (log.read(session, before=epoch_id + 1).join(named, "part_no", "left_semi") for log in (feed.lines, feed.stock))
        changes = (report_changes(t.part_master, t.part_sourcing, stock, lines, t.customer_groups)
                   .groupBy("group_name", "part_no").agg(F.collect_list(F.struct("day", "change", *VALUES)).alias("changes")))
        # a row without changes replaces those it had before
        every = for_each_group(named, t.customer_groups).join(changes, ["group_name", "part_no"], "left")
        feed.changes.write_batch(every.withColumn("changes", F.coalesce("changes", F.array())), epoch_id)
    return start_batches(arrived, handle, checkpoint, **trigger)


def availability_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Day by day, the availability report rows that changed, from streams of order lines and stock counts."""
    base = job_dir(spark, "availability_change_feed", root)
    feed = AvailabilityFeed.under(base)
    run_to_end(start_availability_feed(spark, root, feed, f"{base}/checkpoint"))
    return feed.read_changes(spark)
