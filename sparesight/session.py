"""Session construction and shared folders.

Jobs that cut lineage or keep streaming state need a folder every executor
can reach. They take it from ``spark.checkpoint.dir``; only a local session
without that setting gets a fresh private folder, which is what tests use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "sparesight", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution on and UTC time.

    ``shuffle_partitions`` should be sized so a shuffle partition holds about
    128-256 MB at the target scale; adaptive execution coalesces small ones
    and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local session, a new private folder is
    created and registered; on a cluster the setting is required.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="sparesight-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, under the shared folder.

    Streams keep their checkpoint and output here, so calling the same job on
    the same inputs again resumes instead of starting over. The library
    version is part of the key: a new version starts its streams afresh
    rather than resuming state written by older code.
    """
    from sparesight import __version__
    key = "|".join([__version__, *(os.path.abspath(p) if "://" not in p else p for p in inputs)])
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{job}-{digest}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where a plan reads the same intermediate result several times
    (aggregate-and-join-back steps): the result is computed once, lineage is
    cut, and a lost executor recomputes nothing before this point.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
