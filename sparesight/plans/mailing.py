"""Mailing of reports: each to its recipients, and only when it says something new.

A report's digest is a sum over its rows' hashes, so it does not depend on
their order and is computed with partial aggregation. Messages are kept as a
table with the digest of what was mailed. A run compares today's reports with
the last message of each, writes the changed reports, then adds their messages.
A run that was interrupted or is repeated finds its finished messages there.
Nothing is sent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparesight.functions.fields import date_stamp, utc_days
from sparesight.operators import availability as av
from sparesight.operators import replenishment as rp
from sparesight.session import materialize
from sparesight.sources.sinks import committed_folders, folder_value, partition_path
from sparesight.sources.tables import Tables

MESSAGE_COLUMNS = ("run_date", "kind", "report", "recipients", "report_rows", "attachment", "subject", "body")
MESSAGES = T.StructType([T.StructField(c, {"run_date": T.DateType(), "report_rows": T.LongType()}.get(c, T.StringType()))
                         for c in (*MESSAGE_COLUMNS, "digest")])
TITLES = {"availability": "Availability report", "replenishment": "Replenishment decisions"}


def report_digests(rows: DataFrame, by: str) -> DataFrame:
    """``report, report_rows, digest`` for each value of ``by``; the digest changes with any row, but not with their order."""
    text = F.to_json(F.struct(*[c for c in rows.columns if c != by]))
    sums = [F.sum(F.xxhash64(text, F.lit(salt)).cast("decimal(20,0)")) for salt in ("a", "b")]
    return (rows.groupBy(F.col(by).alias("report"))
            .agg(F.count(F.lit(1)).alias("report_rows"), F.md5(F.concat_ws(",", F.count(F.lit(1)), *sums)).alias("digest")))


def _past_messages(spark: SparkSession, path: str, as_of: dt.date) -> DataFrame:
    """Messages up to and with ``as_of``."""
    folders = committed_folders(spark, path, "run_date=")
    found = [f"{path}/{f}" for f in folders if f <= f"run_date={as_of.isoformat()}"]
    return spark.read.schema(MESSAGES).parquet(*found) if found else spark.createDataFrame([], MESSAGES)


def mail_reports(rows: DataFrame, by: str, names: DataFrame, recipients: DataFrame, kind: str, as_of: dt.date,
                 output_root: str) -> DataFrame:
    """Write the reports that changed since they were last mailed, and add one message for each.

    ``rows`` has all reports of one ``kind``, told apart by the column ``by``;
    ``names`` lists them (column ``report``), those without rows included.
    ``recipients`` has ``report`` and ``address``. A report is mailed at most
    once a day. Reports are written as CSV under ``<kind>``, messages as a table
    under ``messages_<kind>``. Returns the messages added.
    """
    spark, root = rows.sparkSession, output_root.rstrip("/")
    rows = materialize(rows)
    path = f"{root}/messages_{kind}"
    last = (_past_messages(spark, path, as_of).groupBy("report")
            .agg(F.max("run_date").alias("mailed_on"), F.max_by("digest", "run_date").alias("mailed")))
    today = (names.select("report").distinct().join(report_digests(rows, by), "report", "left")
             .withColumns({"report_rows": F.coalesce("report_rows", F.lit(0)), "digest": F.coalesce("digest", F.lit("empty"))}))
    changed = materialize(today.join(last, "report", "left").where(
        F.col("mailed_on").isNull() | ((F.col("mailed_on") < F.lit(as_of)) & (F.col("digest") != F.col("mailed")))))

    addresses = recipients.groupBy("report").agg(F.array_join(F.sort_array(F.collect_set("address")), "; ").alias("recipients"))
    location = partition_path(f"{root}/{kind}", as_of)
    day, title = date_stamp(F.lit(as_of), "short"), F.lit(TITLES.get(kind, kind))
    messages = changed.join(addresses, "report", "left").select(
        F.lit(as_of).alias("run_date"), F.lit(kind).alias("kind"), "report", F.coalesce("recipients", F.lit("")).alias("recipients"),
        "report_rows", F.concat(F.lit(f"{location}/{by}="), folder_value("report")).alias("attachment"),
        F.concat_ws(" ", title, "report", day).alias("subject"),
        F.format_string("%s for %s on " + as_of.isoformat() + ": %d rows, changed since it was last mailed.",
                        title, "report", "report_rows").alias("body"), "digest")

    written = rows.join(changed.select(F.col("report").alias(by)), by, "left_semi")
    (written.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).option("header", True).csv(location))
    for empty in messages.where("report_rows = 0").select("attachment").toLocalIterator():  # a report without rows has a heading
        rows.drop(by).limit(0).coalesce(1).write.mode("overwrite").option("header", True).csv(empty.attachment)
    messages.write.mode("append").parquet(f"{path}/run_date={as_of.isoformat()}")
    return messages.select(*MESSAGE_COLUMNS)


def run_mailing(spark: SparkSession, root: str, recipients: DataFrame, days: Iterable[dt.date], output_root: str) -> DataFrame:
    """Mail the availability and decision reports of each day in turn; returns all messages up to the last day.

    An availability report counts the order lines entered up to the day's end (UTC).
    """
    t, days = Tables(spark, root), sorted(days)
    groups = t.customer_groups.select(F.col("group_name").alias("report"))
    destinations = rp.routes(spark).select(F.col("destination").alias("report"))
    decided = materialize(rp.decide(t.replen_suggestions).where("destination IS NOT NULL").select("destination", *rp.DECISION_COLUMNS))
    for day in days:
        lines = t.order_lines.where(utc_days("entered_at", None, day))
        report = av.availability_report(t.part_master, t.stock_levels, t.part_sourcing, t.supplier_master, lines, t.customer_groups)
        mail_reports(report, "group_name", groups, recipients, "availability", day, output_root)
        mail_reports(decided, "destination", destinations, recipients, "replenishment", day, output_root)
    out = output_root.rstrip("/")
    return (_past_messages(spark, f"{out}/messages_availability", days[-1])
            .unionByName(_past_messages(spark, f"{out}/messages_replenishment", days[-1])).select(*MESSAGE_COLUMNS))
