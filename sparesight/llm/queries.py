"""The operators applied to whole tables: each query takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparesight.llm import (byte_pairs, language_id, nearest, packing, paragraphs, part_codes, quality, quality_network,
                            search, simhash, suffix_tree, toxicity, web_archive)
from sparesight.llm.storage import small_batches


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(folds: int, rest: int) -> Column:
    """Whether a document is held out: the CRC-32 of its id, as text, leaves ``rest``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == rest, F.lit(False))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document its fingerprint and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                         F.col("group").alias("component_id"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a third of them teach nothing."""
    small_batches(spark)
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", _fold(3, 1).alias("held_out"))
    prototypes = language_id.learn_prototypes(docs.where("NOT held_out"))
    found = docs.select("doc_id", "held_out", language_id.identify(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; a quarter of them teach nothing."""
    docs = _table(spark, root, "documents").select("doc_id", "text", _fold(4, 2).alias("held_out"))
    model = toxicity.learn_toxicity(docs.where("NOT held_out"), _table(spark, root, "labels"))
    return (docs.select("doc_id", "held_out", toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The measures and the verdict of every document."""
    docs = _table(spark, root, "documents")
    verdict = quality.judged(F.col("text"), quality.learn_standards(docs))
    return docs.select("doc_id", verdict.alias("found")).select("doc_id", "found.*")


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = _table(spark, root, "documents").select("doc_id", byte_pairs.encoded(F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(byte_pairs.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces, packed into sequences of 2048 tokens."""
    return (packing.packed(_table(spark, root, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
            .withColumnRenamed("id", "doc_id"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC files and read back: payload size, digest and record type."""
    folder = web_archive.archive_folder(spark)
    records = web_archive.read_records(web_archive.write_archives(_table(spark, root, "pages"), folder), folder)
    return records.select(F.col("id").alias("page_id"),
                          F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
                          F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"), "record_type", "refers_to")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return (nearest.nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
            .withColumnRenamed("id", "vec_id"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs of passages that several documents share, with the document that has each first."""
    return (paragraphs.repeated_paragraphs(_table(spark, root, "documents"))
            .withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"}))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The log-probability of every document; a fifth of them teach nothing."""
    docs = _table(spark, root, "documents").select("doc_id", "text", (~_fold(5, 1)).alias("learns"))
    scored = suffix_tree.score_texts(docs)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learns")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def benchmark_searches(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return (search.ranked_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
            .withColumnsRenamed({"item": "item_id", "id": "doc_id"}))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document; the labels of a fifth of them teach nothing."""
    docs = _table(spark, root, "documents").select("doc_id", "text", _fold(5, 0).alias("held_out"))
    model = quality_network.learn_quality(docs, _table(spark, root, "labels"), learns=~F.col("held_out"))
    return (docs.select("doc_id", "held_out", quality_network.quality(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def vector_part_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as the numbers of four codebook entries, with its error and that of its label."""
    found = part_codes.part_codes(_table(spark, root, "embeddings"))
    code = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    return found.select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", "codebooks_sha256")
