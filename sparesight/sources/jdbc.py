"""ERP database scans over JDBC and parameterized SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int | None = None,
              properties: Mapping[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a table or a ``(SELECT ...) alias`` subquery from a database.

    With a numeric ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries that executors run in parallel; filters
    and projections applied afterwards are pushed into those queries.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
              .option("fetchsize", fetch_size))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame] | None = None, **params) -> DataFrame:
    """Run stored SQL with values bound as named parameters (``:name``), never spliced into the text.

    ``tables`` are DataFrames referenced in the text as ``{name}``. A list
    parameter binds as an array, for tests such as
    ``array_contains(:ids, customer_id)``.
    """
    return spark.sql(text, args=params or None, **(tables or {}))
