"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of the tables. ``run`` writes every stage's result to the shared
folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparesight.llm import language_id, packing, paragraphs, quality, simhash
from sparesight.llm.storage import small_batches, stored

# A shorter text shows too few of its language's letter sequences to be rejected by its score.
LEAST_JUDGED_CHARS = 200


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language to the predicted one; drop texts that are in none of those learned."""
    small_batches(spark)
    prototypes = language_id.learn_prototypes(docs)
    found = docs.select(F.struct("*").alias("doc"), language_id.identify(F.col("text"), prototypes).alias("found"))
    least = language_id.least_score(docs, prototypes, least_chars=LEAST_JUDGED_CHARS)
    kept = found.where((F.col("found.lang") != language_id.UNKNOWN)
                       & ((F.col("found.score") >= least) | (F.length("doc.text") < LEAST_JUDGED_CHARS)))
    return kept.select(F.col("doc").withField("lang", F.col("found.lang")).alias("doc")).select("doc.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or look like no language's texts."""
    small_batches(spark)
    verdict = quality.judged(F.col("text"), quality.learn_standards(docs))
    return docs.select(F.struct("*").alias("doc"), verdict.alias("found")).where("found.kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    small_batches(spark)
    return simhash.one_of_each_group(docs, shingle_words=3, max_bits=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep passages that several documents share only where they come first."""
    small_batches(spark)
    return paragraphs.without_repeated(docs, length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    small_batches(spark)
    return packing.packed(docs, os.environ["TOKENIZER_DIR"]).withColumnRenamed("id", "doc_id")


STAGES = [
    ("languages", identify_languages),
    ("quality", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated-passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
