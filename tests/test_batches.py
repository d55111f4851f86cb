"""Segmented per-batch ordering equals a plain window over each batch."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparesight.operators.batches import copies_of, first_stop, number_rows, number_runs, previous_values


def rows_strategy():
    return st.lists(st.tuples(st.integers(0, 3), st.integers(0, 60), st.integers(0, 3)), min_size=1, max_size=80,
                    unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=15, deadline=None)
@given(rows_strategy())
def test_segmented_numbering_matches_window(spark, rows):
    df = spark.createDataFrame(rows, "b long, seq long, k long")
    w = Window.partitionBy("b").orderBy("seq")
    expected = df.select("b", "seq", (F.row_number().over(w) - 1).alias("position"),
                         (1 + F.sum((F.coalesce(F.lag("k").over(w), F.col("k")) != F.col("k")).cast("int"))
                          .over(w.rowsBetween(Window.unboundedPreceding, 0))).alias("run"),
                         F.lag("k").over(w).alias("prev"))
    got = number_rows(df, ["b"], "seq", width=4)
    got = number_runs(got, ["b"], "seq", "k", width=4)
    got = previous_values(got, ["b"], ["seq"], ["k"], segment_cols=None)
    got = got.select("b", "seq", "position", "run", F.col("previous.k").alias("prev"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_previous_values_with_wide_segments(spark):
    rows = [(1, b, s, random.Random(b * 100 + s).randint(0, 9)) for b in range(3) for s in range(5)]
    df = spark.createDataFrame(rows, "key long, batch long, seq long, v long")
    got = previous_values(df, ["key"], ["batch", "seq"], ["v"], segment_cols=["batch"])
    w = Window.partitionBy("key").orderBy("batch", "seq")
    expected = df.select("batch", "seq", F.lag("v").over(w).alias("p"))
    assert sorted(got.select("batch", "seq", F.col("previous.v").alias("p")).collect()) == sorted(expected.collect())


def test_first_stop_and_copies(spark):
    df = spark.createDataFrame([(1, 0, "a"), (1, 1, None), (1, 2, None), (1, 3, "b"), (2, 0, "c")],
                               "b long, seq long, note string")
    stops = {(r.b, r.seq): r.stop_at for r in first_stop(df, ["b"], "seq", F.col("note").isNull()).collect()}
    assert stops[(1, 0)] == 1 and stops[(2, 0)] is None
    copies = {(r.b, r.seq): r.copies for r in copies_of(df, ["b", "note"]).collect()}
    assert copies[(1, 1)] == 2 and copies[(1, 2)] == 2 and copies[(1, 0)] == 1
