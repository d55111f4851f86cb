"""Identifier and document-mining operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparesight.functions.identifiers import (canonical_part_number, classify_identifier, paste_form,
                                              part_number_matches)


def snippet_identifiers(events: DataFrame) -> DataFrame:
    """Kind (``po``, ``part``, ``none``) and canonical number of every capture, one per event.

    Repeated deliveries of an event are identical, so the distinct classified
    rows are one per event.
    """
    return (events.select("event_id", classify_identifier("text").alias("c"))
            .select("event_id", F.col("c.kind").alias("kind"), F.col("c.value").alias("value"))
            .distinct())


def recognised_identifiers(events: DataFrame) -> DataFrame:
    """Captures holding a PO or part number, in the form to paste: ``event_id, ts, desk, kind, value``.

    Stateless per row, so the same expression serves batch and stream inputs;
    de-duplication of repeated deliveries is left to the caller.
    """
    return (events.select("event_id", "ts", "desk", classify_identifier("text").alias("c"))
            .where(F.col("c.kind") != "none")
            .select("event_id", "ts", "desk", F.col("c.kind").alias("kind"),
                    paste_form(F.col("c.kind"), F.col("c.value")).alias("value")))


def document_part_numbers(documents: DataFrame, mode: str = "boundary") -> DataFrame:
    """Every part-number match per document: ``doc_id, position, raw_match, part_no``.

    Each document's whole text is scanned in one expression; matches are
    exploded with their zero-based position. NULL texts give no rows.
    """
    return (documents.select("doc_id", F.posexplode(part_number_matches("text", mode)).alias("position", "raw_match"))
            .select("doc_id", F.col("position").cast("int"), "raw_match",
                    canonical_part_number("raw_match", mode).alias("part_no")))


def document_known_parts(matches: DataFrame, parts: DataFrame) -> DataFrame:
    """Per document, the part-master parts it mentions and how often."""
    return (matches.join(parts.select("part_no"), "part_no", "left_semi")
            .groupBy("doc_id", "part_no").agg(F.count(F.lit(1)).alias("mentions")))


def top_mentioned_parts(matches: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` part numbers mentioned in the most documents (ties: smaller part number).

    Mentions are counted per part and document, then per part; the global
    rank takes a top-k, which Spark computes with a partial limit per task.
    """
    per_doc = matches.groupBy("part_no", "doc_id").agg(F.count(F.lit(1)).alias("m"))
    per_part = per_doc.groupBy("part_no").agg(F.count(F.lit(1)).alias("documents"),
                                             F.sum("m").cast("long").alias("mentions"))
    top = per_part.orderBy(F.col("documents").desc(), F.col("part_no")).limit(k)
    order = Window.orderBy(F.col("documents").desc(), F.col("part_no"))
    return top.select("part_no", F.row_number().over(order).cast("int").alias("rank"), "documents", "mentions")


def document_outbox(documents: DataFrame, matches: DataFrame, location: str) -> DataFrame:
    """One message record per document with its match counts; ``location`` holds the written match list."""
    counts = matches.groupBy("doc_id").agg(F.count(F.lit(1)).alias("matches"),
                                           F.count_distinct("part_no").alias("parts"))
    found, parts = (F.coalesce(c, F.lit(0)) for c in ("matches", "parts"))
    return (documents.select("doc_id", "file_name").join(counts, "doc_id", "left")
            .select("doc_id", found.alias("matches"), parts.alias("parts"), F.lit(location).alias("attachment"),
                    F.concat(F.lit("Part numbers in "), "file_name").alias("subject"),
                    F.format_string("%s mentions %d part numbers, %d of them different. The attached list has them "
                                    "in order of appearance.", "file_name", found, parts).alias("body")))


def named_parts(worklist: DataFrame, requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Nine-digit numbers named anywhere: ``named_no``, with the distinct captures and documents and the request rows that name it."""
    sources = [worklist.select(F.col("pn").cast("string").alias("named_no"), F.col("event_id").alias("by"), F.lit("captures").alias("in")).distinct(),
               requests.select(F.col("pn").cast("string").alias("named_no"), F.lit(None).cast("long").alias("by"), F.lit("requests").alias("in")),
               matches.select(F.col("part_no").alias("named_no"), F.col("doc_id").alias("by"), F.lit("documents").alias("in")).distinct()]
    rows = sources[0].unionByName(sources[1]).unionByName(sources[2]).where(F.col("named_no").rlike(r"^[0-9]{9}\z"))
    return rows.groupBy("named_no").agg(*[F.count_if(F.col("in") == s).alias(s) for s in ("captures", "requests", "documents")])


def one_digit_keys(numbers: DataFrame, column: str, digits: int = 9) -> DataFrame:
    """Each number once for every digit, with that digit's ``place`` and the ``others`` without it.

    Two numbers differ in one place, or in none, exactly when they share a key,
    so near numbers are found by an equi-join instead of comparing all pairs.
    """
    return (numbers.withColumn("place", F.explode(F.sequence(F.lit(1), F.lit(digits))))
            .withColumn("others", F.expr(f"concat(left({column}, place - 1), substring({column}, place + 1))")))


def part_number_corrections(named: DataFrame, parts: DataFrame) -> DataFrame:
    """Known parts that differ in exactly one digit from a named number that is not known itself.

    Numbers are counted before the search, so how often one is named changes neither its corrections nor their cost.
    """
    known = parts.where(F.col("part_no").rlike(r"^[0-9]{9}\z")).select("part_no").distinct()
    unknown = named.join(parts.select(F.col("part_no").alias("named_no")), "named_no", "left_anti")
    near = one_digit_keys(unknown, "named_no").join(one_digit_keys(known, "part_no"), ["place", "others"])
    return near.select("named_no", "part_no", "place", "captures", "requests", "documents")
