"""The table of latest rows stays right through folds, replays and readers of an earlier state."""

from sparesight.streaming.sinks import UpsertLog

ROWS = "k string, n int, v string"


def test_latest_row_per_key_through_folds_and_replays(spark, scratch):
    log, expected, states = UpsertLog(f"{scratch}/t", ["k", "n"], fold_every=3), {}, []
    assert not log.has_rows(spark)
    for epoch in range(8):
        states.append(dict(expected))
        changed = {("a", epoch % 4): f"{epoch}", (None, 1): f"null {epoch}"}
        expected |= changed
        batch = spark.createDataFrame([(*k, v) for k, v in changed.items()], ROWS)
        log.write_batch(batch, epoch)
        if epoch in (2, 5, 6):  # delivered again after a failure, also right after a fold
            log.write_batch(batch, epoch)
        assert {(r.k, r.n): r.v for r in log.read(spark).collect()} == expected
        assert log.read(spark).count() == len(expected)
        if epoch:
            assert {(r.k, r.n): r.v for r in log.read(spark, before=epoch).collect()} == states[epoch]


def test_a_base_that_is_still_being_written_is_not_read(spark, scratch):
    log = UpsertLog(f"{scratch}/t", ["k", "n"], fold_every=100)
    log.write_base(spark.createDataFrame([("a", 1, "old"), ("b", 1, "old")], ROWS))
    log.write_batch(spark.createDataFrame([("a", 1, "new")], ROWS), 0)
    spark.createDataFrame([("half", 1, "x")], ROWS).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/t/base/version=000000000001")
    assert {tuple(r) for r in log.read(spark).collect()} == {("a", 1, "new"), ("b", 1, "old")}
