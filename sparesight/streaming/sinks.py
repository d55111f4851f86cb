"""Streaming sinks: exactly-once appends and tables of the latest value per key.

An aggregation in update mode emits the current value of every key that
changed in a micro-batch. ``UpsertLog`` keeps those rows as a small change set
for each micro-batch, next to a base table. A micro-batch replayed after a
failure rewrites its own change set instead of adding to it. From time to time
the change sets are folded into a new base, so readers never have many of them
to go through.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparesight.sources.sinks import committed_folders, write_snapshot


class UpsertLog:
    """A table of the latest row per key, as a base and the change sets of later micro-batches.

    ``base/version=<n>`` holds the table before micro-batch ``n``, and
    ``changes/epoch=<n>`` the rows that micro-batch changed. Only complete
    folders are read, so a reader sees one state also while a new base is being
    written. Superseded folders stay for readers that still use them.
    """

    def __init__(self, path: str, keys: Sequence[str], fold_every: int = 20):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.fold_every = fold_every

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Store the rows that a micro-batch changed, one for each of its keys; fold after every ``fold_every`` micro-batches."""
        batch.write.mode("overwrite").parquet(f"{self.path}/changes/epoch={epoch_id:012d}")
        spark, after = batch.sparkSession, epoch_id + 1
        # a replayed micro-batch has the same rows, so a base that was finished before the failure stays right
        if after % self.fold_every == 0 and f"version={after:012d}" not in committed_folders(spark, f"{self.path}/base", "version="):
            self.write_base(self.read(spark, before=after), after)

    def write_base(self, table: DataFrame, before: int = 0) -> None:
        """Store the whole table as it stands before a micro-batch."""
        write_snapshot(table, f"{self.path}/base", version=f"{before:012d}")

    def _parts(self, spark: SparkSession, before: int | None) -> tuple[str | None, list[str]]:
        """The newest base, and the change sets since then, without those of ``before`` and later micro-batches."""
        last = "~" if before is None else f"{before:012d}"
        bases = [f for f in committed_folders(spark, f"{self.path}/base", "version=") if f <= f"version={last}"]
        first = bases[-1].removeprefix("version=") if bases else ""
        sets = [f"{self.path}/changes/{f}" for f in committed_folders(spark, f"{self.path}/changes", "epoch=")
                if f"epoch={first}" <= f < f"epoch={last}"]
        return f"{self.path}/base/{bases[-1]}" if bases else None, sets

    def has_rows(self, spark: SparkSession, before: int | None = None) -> bool:
        """Whether any base or change set has been stored."""
        base, sets = self._parts(spark, before)
        return bool(base or sets)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest row of every key; ``before`` leaves out that micro-batch and later ones.

        Changes are reduced to one row per key and replace that row of the base.
        They are few, so the base is neither sorted nor moved as long as the planner finds them small enough.
        """
        base, sets = self._parts(spark, before)
        if not sets:
            if base is None:
                raise FileNotFoundError(f"nothing stored under {self.path}")
            return spark.read.parquet(base)
        log = spark.read.option("basePath", f"{self.path}/changes").parquet(*sets)
        values = [c for c in log.columns if c not in self.keys and c != "epoch"]
        latest = F.max_by(F.struct(*values), F.col("epoch").cast("long")).alias("v")
        changed = log.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])
        if base is None:
            return changed
        table, new = spark.read.parquet(base), changed.select(*[F.col(k).alias(f"_{k}") for k in self.keys])
        same_key = reduce(lambda a, b: a & b, [table[k].eqNullSafe(new[f"_{k}"]) for k in self.keys])
        return table.join(new, same_key, "left_anti").unionByName(changed)


def start_upsert(stream: DataFrame, log: UpsertLog, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Run an update-mode stream into an upsert log."""
    writer = (stream.writeStream.outputMode("update").foreachBatch(log.write_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


def start_append(stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink's log makes each row land once."""
    writer = (stream.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, processing_time).start()


def start_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, epoch_id)`` for every micro-batch; it must be idempotent per epoch."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
