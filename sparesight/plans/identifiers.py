"""Document mining and clipboard identifier jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sparesight.operators import identifiers as ids
from sparesight.operators.replenishment import worklist_lines
from sparesight.plans.availability import DEFAULT_AS_OF
from sparesight.sources.sinks import write_report
from sparesight.sources.tables import Tables


def document_part_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Part numbers in each received document, in order, as found and canonical."""
    return ids.document_part_numbers(Tables(spark, root).part_docs)


def document_part_numbers_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Matches as the original scan found them, boundary characters included."""
    return ids.document_part_numbers(Tables(spark, root).part_docs, mode="consuming")


def document_known_parts(spark: SparkSession, root: str) -> DataFrame:
    """Known parts each document mentions, with the number of mentions."""
    t = Tables(spark, root)
    return ids.document_known_parts(ids.document_part_numbers(t.part_docs), t.part_master)


def top_mentioned_parts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The part numbers mentioned in the most documents."""
    return ids.top_mentioned_parts(ids.document_part_numbers(Tables(spark, root).part_docs), k)


def snippet_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """PO number, part number or neither, for every clipboard capture."""
    return ids.snippet_identifiers(Tables(spark, root).clip_events)


def part_number_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Known parts one digit away from unknown numbers in captures, order requests and documents."""
    t = Tables(spark, root)
    named = ids.named_parts(worklist_lines(t.clip_events), t.order_requests, ids.document_part_numbers(t.part_docs))
    return ids.part_number_corrections(named, t.part_master)


def scan_documents(spark: SparkSession, documents: DataFrame, output_root: str,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the dated match list of ``documents`` and one outgoing message record per document.

    ``documents`` is a table or the result of ``sources.files.read_documents``.
    The list goes to ``document_parts``, the records to ``document_outbox``
    under ``output_root``; the records are returned. Nothing is sent.
    """
    out = output_root.rstrip("/")
    found = ids.document_part_numbers(documents)
    location = write_report(found, f"{out}/document_parts", as_of)
    outbox = ids.document_outbox(documents, spark.read.schema(found.schema).parquet(location), location)
    return spark.read.schema(outbox.schema).parquet(write_report(outbox, f"{out}/document_outbox", as_of))
