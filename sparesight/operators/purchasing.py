"""Order entry and promise-date updates from uploaded files.

Order requests: rows with a positive part number and a positive truncated
quantity become fixed-width key-in fields; the rest are quarantined with a
reason. A requested week at or before next week (``week <= cw + 1``, plain
integers, no year roll-over) resets week and day to 0; otherwise a day above
5 becomes 5.

Promise updates, per file in row order, missing numbers counting as 0:
(1) every copy of a row repeated in the file is dropped; (2) weeks before
the current week are dropped; (3) the first remaining row with a zero PO,
line, week or day stops the file: it and every later row are dropped;
(4) current-week rows are dropped; (5) rows whose PO line is not open are
skipped. Rows are classified once with a ``stage`` column, so the plan, the
skipped list and the per-file counts all come from one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparesight.functions.fields import (audit_comment, clamp_weekday, date_stamp, fill_zero, trim_code,
                                         truncate_to_long, utc_date, week_code, week_code_of, zero_fill)
from sparesight.session import materialize
from sparesight.operators.batches import copies_of, first_stop, number_rows, number_runs, previous_values

DEFAULT_COMMENT = "Promise updated."
COMMENT_WIDTH = 57

ENTRY_COLUMNS = ("batch_id", "seq", "position", "part_field", "qty_field", "week_field", "day_field")


def classify_order_requests(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Order request rows with the reject reason (NULL when kept) and the resulting fields."""
    cw = week_code_of(as_of)
    pn = fill_zero("pn")
    tq = truncate_to_long("qty")
    reason = (F.when(pn == 0, F.lit("no_part"))
              .when(pn < 0, F.lit("bad_part"))
              .when(tq.isNull() | (tq == 0), F.lit("no_qty"))
              .when(tq < 0, F.lit("bad_qty")))
    week, day = fill_zero("week_req"), fill_zero("day_req")
    reset = week <= F.lit(cw + 1)
    return requests.select(
        "batch_id", "seq", "source_file", reason.alias("reason"),
        reset.alias("date_reset"), ((~reset) & (day > 5)).alias("day_capped"),
        zero_fill(pn, 18, 9).alias("part_field"), zero_fill(tq, 8, 8).alias("qty_field"),
        zero_fill(F.when(reset, F.lit(0)).otherwise(week), 4, 4).alias("week_field"),
        zero_fill(F.when(reset, F.lit(0)).otherwise(clamp_weekday(day)), 1, 1).alias("day_field"))


def order_entry_lines(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Kept order requests with their position in the file and key-in fields."""
    kept = classify_order_requests(requests, as_of).where(F.col("reason").isNull())
    return number_rows(kept, ["batch_id"], "seq").select(*ENTRY_COLUMNS)


def order_request_rejects(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Order request rows that cannot be keyed in, with the first reason that applies."""
    return (classify_order_requests(requests, as_of).where(F.col("reason").isNotNull())
            .select("batch_id", "seq", "source_file", "reason"))


def order_request_batch_summary(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Per file: rows read, kept, rejected, and kept rows with the date reset or the day capped."""
    rows = classify_order_requests(requests, as_of)
    kept = F.col("reason").isNull()
    return (rows.groupBy("batch_id")
            .agg(F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("rows"),
                 F.count_if(kept).alias("kept"), F.count_if(~kept).alias("rejected"),
                 F.count_if(kept & F.col("date_reset")).alias("date_reset"),
                 F.count_if(kept & F.col("day_capped")).alias("day_capped")))


def open_po_lines(po_lines: DataFrame) -> DataFrame:
    """One row per PO line with ``is_open`` (copies of a line are identical)."""
    return po_lines.groupBy("po", "po_line").agg(F.bool_or("is_open").alias("is_open"))


def staged_updates(updates: DataFrame, week: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Every promise update row with ``stage``: the step before the open-line check that drops it, NULL if it is due.

    ``week`` is the current week at the time the file is worked off; ``keep`` names further columns to carry along.
    """
    rows = updates.select("batch_id", "seq", "source_file",
                          fill_zero("po").cast("long").alias("po"), fill_zero("po_line").cast("int").alias("po_line"),
                          fill_zero("new_week").cast("int").alias("new_week"),
                          fill_zero("new_day").cast("int").alias("new_day"), "note", *keep)
    rows = copies_of(rows, ["batch_id", "po", "po_line", "new_week", "new_day", "note"])
    dup = F.col("copies") > 1
    past = F.col("new_week") < week
    zero = (F.col("po") == 0) | (F.col("po_line") == 0) | (F.col("new_week") == 0) | (F.col("new_day") == 0)
    rows = first_stop(rows, ["batch_id"], "seq", ~dup & ~past & zero)
    stopped = F.col("stop_at").isNotNull() & (F.col("seq") >= F.col("stop_at"))
    return rows.withColumn("stage", F.when(dup, "duplicates").when(past, "past").when(stopped, "stopped")
                           .when(F.col("new_week") == week, "current_week"))


def classify_promise_updates(updates: DataFrame, po_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Every promise update row with ``stage``: the step that drops it, or ``applied``/``skipped``.

    The classified rows are materialized once in the shared checkpoint folder,
    because the plan, the skipped list and the summary all read them and the
    repeated-row and stop checks join aggregates back to the rows.

    Stages: ``duplicates``, ``past``, ``stopped``, ``current_week``,
    ``applied``, ``skipped``; ``skip_reason`` is ``closed`` or ``unknown``.
    """
    rows = staged_updates(updates, F.lit(week_code_of(as_of))).join(open_po_lines(po_lines), ["po", "po_line"], "left")
    final = F.when(F.coalesce("is_open", F.lit(False)), "applied").otherwise("skipped")
    skip_reason = F.when(F.col("is_open").isNull(), F.lit("unknown")).otherwise(F.lit("closed"))
    return materialize(rows.withColumn("stage", F.coalesce("stage", final)).withColumn(
        "skip_reason", F.when(F.col("stage") == "skipped", skip_reason)))


def backlog_updates(updates: DataFrame, po_lines: DataFrame, default_comment: str = DEFAULT_COMMENT) -> DataFrame:
    """Promise updates that were due when their file was uploaded, and what to do with each now.

    ``updates`` has the upload day of each file in ``uploaded_on``; without one
    nothing is due. A line was open at the end of that day if it is open now or
    was changed later, because closing a line is its last change. ``outcome`` is
    ``closed`` if the line is closed now, ``overtaken`` if it was changed after
    that day or a later upload (then file, then row) updates it too, else
    ``apply``: at most one update of a line, whatever the order of the files.
    """
    due = (staged_updates(updates.where("uploaded_on IS NOT NULL"), week_code("uploaded_on"), keep=["uploaded_on"])
           .where("stage IS NULL"))
    lines = po_lines.groupBy("po", "po_line").agg(F.bool_or("is_open").alias("is_open"), F.max("changed_at").alias("changed_at"))
    changed_later = utc_date("changed_at") > F.col("uploaded_on")
    rows = due.join(lines, ["po", "po_line"]).withColumn("changed_later", F.coalesce(changed_later, F.lit(False)))
    rows = materialize(rows.where("is_open OR changed_later"))
    place = F.struct("uploaded_on", "batch_id", "seq")
    last = rows.groupBy("po", "po_line").agg(F.max(place).alias("last"))
    outcome = (F.when(~F.col("is_open"), "closed").when(F.col("changed_later") | (F.col("last") > place), "overtaken")
               .otherwise("apply"))
    comment = audit_comment("note", date_stamp("uploaded_on"), default_comment, COMMENT_WIDTH)
    return (rows.join(last, ["po", "po_line"])
            .select("batch_id", "seq", "uploaded_on", "po", "po_line", "new_week", clamp_weekday("new_day").alias("new_day"),
                    outcome.alias("outcome"), comment.alias("comment")))


PLAN_COLUMNS = ("batch_id", "seq", "po", "po_line", "new_week", "new_day", "comment", "run")


def promise_update_plan(updates: DataFrame, po_lines: DataFrame, as_of: dt.date,
                        default_comment: str = DEFAULT_COMMENT) -> DataFrame:
    """The PO line updates to apply: capped day, audit comment and PO run number."""
    return planned_updates(classify_promise_updates(updates, po_lines, as_of), as_of, default_comment)


def planned_updates(classified: DataFrame, as_of: dt.date, default_comment: str = DEFAULT_COMMENT) -> DataFrame:
    """The plan of already classified promise updates."""
    applied = classified.where(F.col("stage") == "applied")
    stamp = as_of.strftime("%Y%m%d")
    applied = applied.select("batch_id", "seq", "po", "po_line", "new_week",
                             clamp_weekday("new_day").alias("new_day"),
                             audit_comment("note", stamp, default_comment, COMMENT_WIDTH).alias("comment"))
    return number_runs(applied, ["batch_id"], "seq", "po").select(*PLAN_COLUMNS)


def promise_updates_skipped(updates: DataFrame, po_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Due updates not applied because their PO line is closed or unknown."""
    return skipped_updates(classify_promise_updates(updates, po_lines, as_of))


def skipped_updates(classified: DataFrame) -> DataFrame:
    """The skipped rows of already classified promise updates."""
    return (classified.where(F.col("stage") == "skipped")
            .select("batch_id", "seq", "po", "po_line", F.col("skip_reason").alias("reason")))


def promise_run_summary(updates: DataFrame, po_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Per file: rows read and dropped at each step, applied and skipped."""
    rows = classify_promise_updates(updates, po_lines, as_of)
    stages = ("duplicates", "past", "stopped", "current_week", "applied", "skipped")
    return (rows.groupBy("batch_id")
            .agg(F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("rows_read"),
                 *[F.count_if(F.col("stage") == s).alias(s) for s in stages]))


def winning_updates(plan: DataFrame) -> DataFrame:
    """Per PO line, the planned update with the greatest ``(batch_id, seq)``."""
    last = F.max(F.struct("batch_id", "seq", "new_week", "new_day", "comment"))
    return plan.groupBy("po", "po_line").agg(last.alias("w"))


SNAPSHOT_COLUMNS = ("po", "po_line", "supplier_id", "part_no", "order_qty", "is_open", "prom_week",
                    "prom_day", "note", "changed_at", "updated")


def apply_updates(po_lines: DataFrame, winners: DataFrame, changed_at: dt.datetime) -> DataFrame:
    """New PO snapshot: winning updates overwrite week, day and note; other lines stay as stored."""
    hit = F.col("w").isNotNull()
    return (po_lines.join(winners, ["po", "po_line"], "left")
            .select("po", "po_line", "supplier_id", "part_no", "order_qty", "is_open",
                    F.when(hit, F.col("w.new_week")).otherwise(F.col("prom_week")).alias("prom_week"),
                    F.when(hit, F.col("w.new_day")).otherwise(F.col("prom_day")).alias("prom_day"),
                    F.when(hit, F.col("w.comment")).otherwise(F.col("note")).alias("note"),
                    F.when(hit, F.lit(changed_at)).otherwise(F.col("changed_at")).alias("changed_at"),
                    hit.alias("updated")))


def run_timestamp(as_of: dt.date) -> dt.datetime:
    """Change time recorded on updated PO lines: the run date at midnight UTC."""
    return dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)


def promise_change_log(plan: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Every planned update with the line's week and day before and after it.

    The previous values come from the line's previous update in
    ``(batch_id, seq)`` order, or from the PO line for its first update.
    """
    with_prev = previous_values(materialize(plan), ["po", "po_line"], ["batch_id", "seq"], ["new_week", "new_day"])
    stored = open_po_lines_values(po_lines)
    return (with_prev.join(stored, ["po", "po_line"], "left")
            .select("batch_id", "seq", "po", "po_line",
                    F.when(F.col("previous").isNotNull(), F.col("previous.new_week"))
                    .otherwise(F.col("prom_week")).alias("old_week"),
                    F.when(F.col("previous").isNotNull(), F.col("previous.new_day"))
                    .otherwise(F.col("prom_day")).alias("old_day"),
                    "new_week", "new_day"))


def open_po_lines_values(po_lines: DataFrame) -> DataFrame:
    """Stored promised week and day per PO line."""
    return po_lines.groupBy("po", "po_line").agg(F.first("prom_week").alias("prom_week"),
                                                 F.first("prom_day").alias("prom_day"))



def monday_of(week: Column) -> Column:
    """Monday of a week code YYWW (ISO week WW of 20YY); NULL for a code that names no week."""
    first = F.trunc(F.make_date(2000 + F.floor(week / 100).cast("int"), F.lit(1), F.lit(4)), "week")
    monday = F.date_add(first, (week % 100 - 1) * 7)
    return F.when(week.between(1, 9999), F.when(week_code(monday, iso_year=True) == week, monday))


def supplier_slippage(log: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Per supplier with a changed PO line, how far its promised weeks moved.

    A line's shift is the number of calendar weeks from its stored promised
    week to the week of its last update. ``repeatedly_postponed`` counts lines
    that two or more updates moved to a later week.
    """
    later = F.count_if(F.col("new_week") > F.col("old_week"))
    changes = log.groupBy("po", "po_line").agg(F.count(F.lit(1)).alias("updates"), later.alias("postponements"),
                                               F.max(F.struct("batch_id", "seq", "new_week")).alias("last"))
    shift = (F.datediff(monday_of(F.col("last.new_week")), monday_of(F.col("prom_week"))) / 7).cast("int")
    lines = (po_lines.select("po", "po_line", trim_code("supplier_id").alias("supplier_id"), "is_open", "prom_week")
             .join(changes, ["po", "po_line"], "left").withColumn("shift", shift))
    return (lines.groupBy("supplier_id")
            .agg(F.count_if("is_open").alias("open_lines"), F.count("updates").alias("changed_lines"),
                 F.sum("updates").alias("updates"), F.count_if(F.col("shift") > 0).alias("postponed"),
                 F.count_if(F.col("shift") < 0).alias("advanced"),
                 F.count_if(F.col("postponements") >= 2).alias("repeatedly_postponed"),
                 F.avg("shift").alias("avg_shift"), F.max("shift").alias("max_shift"))
            .where(F.col("changed_lines") > 0))
