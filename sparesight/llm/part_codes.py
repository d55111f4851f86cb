"""Short codes for vectors: each quarter of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted on all vectors in whole numbers, so the result does
not depend on how the work is divided. Equal parts are counted first and meet
the codebook once. In a task, sorted parts form a trie: parts with the same
first components share the distances summed up over those components. The trie
is walked depth first; where a part shares nothing more with others, the rest
of its components is added at once. At the leaves each part takes its nearest
entry and is added to that entry's sums with the number of vectors that have it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparesight.llm.storage import stored

SCALE = 1024


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two matrices of whole numbers."""
    largest = int(max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)))
    if 4 * largest ** 2 * points.shape[1] < 2 ** 53:  # floating point holds all of these numbers exactly
        a, b = points.astype(float), entries.astype(float)
        return ((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)).astype(np.int64)
    return sum(((points[:, i, None] - entries[:, i]) ** 2 for i in range(points.shape[1])),
               np.zeros((len(points), len(entries)), np.int64))


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and its squared distance.

    Parts are given in lexicographic order, so that the parts below a node of the trie stand together.
    """
    codes, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    open_nodes = [(0, len(parts), 0, np.zeros(len(entries), np.int64))]
    while open_nodes:
        first, last, depth, above = open_nodes.pop()
        if first == last:
            continue
        if depth == parts.shape[1]:  # equal parts
            codes[first:last], errors[first:last] = above.argmin(), above.min()
            continue
        values = parts[first:last, depth]
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        ends = np.append(starts[1:], last - first)
        alone = ends - starts == 1
        if alone.any():
            rows = first + starts[alone]
            distances = above + squared_distances(parts[rows, depth:], entries[:, depth:])
            codes[rows] = distances.argmin(axis=1)
            errors[rows] = distances.min(axis=1)
        for a, b in zip(starts[~alone], ends[~alone]):
            open_nodes.append((first + a, first + b, depth + 1, above + (values[a] - entries[:, depth]) ** 2))
    return codes, errors


def _whole(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def _finite(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _fitted(parts: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: every entry that some part is nearest to becomes the mean of those parts, rounded down."""
    width = books[0].shape[1]

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros((len(book), width + 1), np.int64) for book in books]
        for frame in frames:
            for place, rows in frame.groupby("place"):
                values = np.stack(rows["part"].to_list())
                codes, _ = nearest_entries(values, books[place])
                np.add.at(sums[place], codes, np.hstack([values, np.ones((len(values), 1), np.int64)])
                          * rows["n"].to_numpy()[:, None])
        for place, found in enumerate(sums):
            used = np.flatnonzero(found[:, -1])
            if len(used):
                yield pd.DataFrame({"place": place, "entry": used, "sums": list(found[used])})

    totals = (parts.mapInPandas(assign, "place int, entry int, sums array<long>").groupBy("place", "entry")
              .agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums")))
    books = [book.copy() for book in books]
    for place, entry, sums in totals.collect():  # a row for each entry at most
        books[place][entry] = np.array(sums[:-1]) // sums[-1]
    return books


def part_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
               parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """``id, label, codes, error, label_error, codebooks_sha256`` for each vector.

    Components are multiplied by 1024 and rounded down. The codebook of each
    part starts as that part of the vectors with the smallest ids (fewer than
    ``entries`` if there are fewer vectors). ``codes`` has the entry of every
    part, ``error`` the squared distance to the entries, ``label_error`` its sum
    over all vectors with the same label, null being one of them.

    Left out are rows without an id, with a null or empty vector, with a null or
    non-finite component, or with another length than the vector of the smallest
    id. That length must be a multiple of ``parts``. Rows with equal ids count
    each. An empty table gives no rows.
    """
    rows = stored(vectors.where(F.col(id_col).isNotNull() & _finite(F.col(vector_col)))
                  .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), _whole(F.col(vector_col)).alias("vector")),
                  "whole-vectors")
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}, "
              "codes array<int>, error long")
    first = rows.orderBy("id", "vector").select("vector").first()
    if first is None:
        return (rows.sparkSession.createDataFrame([], schema)
                .withColumns({"label_error": F.lit(0).cast("long"), "codebooks_sha256": F.lit("")}))
    length = len(first.vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    rows, width = rows.where(F.size("vector") == length), length // parts
    seeds = np.array([r.vector for r in rows.orderBy("id", "vector").select("vector").limit(entries).collect()], np.int64)
    books = np.split(seeds, parts, axis=1)

    cut = F.posexplode(F.array(*[F.slice("vector", i * width + 1, width) for i in range(parts)])).alias("place", "part")
    counted = stored(rows.select(cut).groupBy("place", "part").agg(F.count(F.lit(1)).alias("n"))
                     .repartitionByRange("place", "part").sortWithinPartitions("place", "part"), "distinct-parts")
    for _ in range(rounds):
        books = _fitted(counted, books)

    # ids and labels stay out of pandas, which would turn whole numbers with nulls among them into floating point
    @F.pandas_udf("struct<codes:array<int>,error:long>")
    def coded(batch: pd.Series) -> pd.DataFrame:
        matrix = np.stack(batch.to_list()) if len(batch) else np.zeros((0, length), np.int64)
        codes, error = np.zeros((len(matrix), parts), np.int32), np.zeros(len(matrix), np.int64)
        for place, values in enumerate(np.split(matrix, parts, axis=1)):
            order = np.lexsort(values.T[::-1])
            codes[order, place], errors = nearest_entries(values[order], books[place])
            error[order] += errors
        return pd.DataFrame({"codes": list(codes), "error": error})

    found = stored(rows.select("id", "label", coded("vector").alias("c")).select("id", "label", "c.*"), "part-codes")
    totals = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    return (found.join(totals, found["label"].eqNullSafe(totals["of"]), "left").drop("of")
            .withColumn("codebooks_sha256", F.lit(digest)))
