"""Report and table writers.

Reports are written as Parquet or CSV folders under ``run_date=<date>``,
partitioned by a grouping column; a rerun for a date replaces that date's
folder and leaves other dates alone.
Snapshots are written as new versions that become visible only once complete.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def partition_path(root: str, as_of: dt.date, **parts: str) -> str:
    """Folder of one written report partition, as Spark names it."""
    path = f"{root.rstrip('/')}/run_date={as_of.isoformat()}"
    for key, value in parts.items():
        path += f"/{key}={value}"
    return path


def folder_value(column: str) -> Column:
    """A partition value as it stands in its folder's name: Spark writes special characters as ``%`` and their code."""
    special = "%\"#'*/:=?\\{[]^\x7f" + "".join(map(chr, range(1, 32)))
    return reduce(lambda name, c: F.replace(name, F.lit(c), F.lit(f"%{ord(c):02X}")), special, F.col(column))


def write_report(df: DataFrame, path: str, as_of: dt.date, by: Sequence[str] = (),
                 fmt: str = "parquet") -> str:
    """Write a dated report under ``path/run_date=<as_of>``, partitioned by ``by``.

    The date's folder is overwritten as a whole, so a rerun for the date
    replaces every report of that date (a group that no longer has rows
    loses its old file) and leaves other dates alone. Rows are clustered by
    ``by`` first with a rebalance, so each partition folder gets few files,
    while adaptive execution splits a partition value too large for one task
    (a big group's report is written by several tasks, not one). A task
    retried after an executor loss rewrites its own files through the output
    committer. Returns the date's folder.
    """
    target = partition_path(path, as_of)
    out = df.hint("rebalance", *by) if by else df
    writer = out.write.mode("overwrite").partitionBy(*by) if by else out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(target)
    else:
        writer.format(fmt).save(target)
    return target


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the folders under ``root`` that begin with ``prefix`` and whose write finished, in order."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            names.append(name)
    return sorted(names)


def latest_snapshot_path(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """Folder of the newest complete version of a snapshot table, if any; ``before`` leaves out that version and later ones."""
    versions = [v for v in committed_folders(spark, root, "version=") if before is None or v < f"version={before}"]
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def write_snapshot(df: DataFrame, root: str, version: str | None = None) -> str:
    """Write a new version of a snapshot table and return its folder.

    Readers take the newest version with a ``_SUCCESS`` marker, which the
    committer writes only after every task has committed, so a reader sees
    either the old or the new snapshot, never a mix. ``version`` defaults
    to a time-ordered unique name; passing the same name again rewrites that
    version, which makes a retried write idempotent. Old versions are kept
    for readers still using them.
    """
    if version is None:
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = f"{root.rstrip('/')}/version={version}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read the newest complete version of a snapshot table."""
    path = latest_snapshot_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.parquet(path)
