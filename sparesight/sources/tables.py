"""Parquet scans of the ERP extracts with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparesight.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under an extract folder: one file, a folder of files, or several landed files."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one ERP table with its declared schema.

    Filters and projections applied later reach the Parquet scan as pushed
    filters and a pruned read schema.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one extract folder: ``Tables(spark, root).order_lines``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Read one ERP table as a stream of files landing in ``root``.

    The files are those that ``read_table`` reads. They are picked up once each, in modification order; the stream's checkpoint
    records which files were read, so a restart neither repeats nor skips one.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(root, name))
