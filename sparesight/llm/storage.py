"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparesight.session import shared_dir

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _new_path(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _written(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Write ``df`` and read it back; the files of its shuffles go as soon as it is written."""
    conf = df.sparkSession.conf
    before = conf.get(RELEASE_SHUFFLES, "false")
    conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").partitionBy(*[by] if by else []).parquet(path)
    finally:
        conf.set(RELEASE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and continue from the written table.

    Used behind expensive passes over the texts: what follows may read the
    table several times, with column pruning, and a lost executor repeats
    nothing before this point.
    """
    return _written(df, _new_path(df.sparkSession, name))


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[tuple[Callable, Callable]]:
    """Two functions: ``keep`` is like :func:`stored`, but its tables are deleted when the block ends.

    ``keep(df, name, by)`` also divides a table by a column, and ``drop(name, part)`` deletes
    a part, such as ``"kind=1"``, before the block ends. What is used after the block must have been
    stored otherwise by then.
    """
    paths: dict[str, str] = {}

    def keep(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        paths[name] = _new_path(spark, name)
        return _written(df, paths[name], by)

    def drop(name: str, part: str = "") -> None:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{paths[name]}/{part}")
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
    try:
        yield keep, drop
    finally:
        for name in paths:
            drop(name)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """The rows as ``doc``, each with a number ``row`` that stays the same however often the table is read.

    Spark numbers rows by their place in a scan, which depends on how many cores
    the cluster has at that moment. So the numbers are stored with the rows.
    """
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), name)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand rows to Python workers this many at a time, for the rest of the session.

    Spark's own 10,000 rows are more than a worker's memory should hold when texts are long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
