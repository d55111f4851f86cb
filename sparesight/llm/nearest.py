"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors get one more component that makes all of them equally long, which
turns the largest inner product into the smallest distance. Centroids are
fitted on a bounded sample, and clusters of more than twice the mean size are
split. Every vector goes to the list of its nearest centroid; one near a border
also goes to the lists of other centroids that are nearly as close. Centroids
are found through a graph of their neighbours held in memory. A query reads the
lists whose centroids lie within a ratio of its reach, the distance at which the
lists hold enough vectors for an answer. That ratio is measured: the exact
neighbours of some queries show how far the lists lie that hold them, so the
share of neighbours found does not fall as tables grow. The nearest few lists are
read first. All others return only what beats the last of the neighbours found there.

Neighbouring lists form regions of a bounded number of entries. A query is sent once
to each region that has any of its lists. A task holds the entries of one region and
lets the queries pass by in small batches, so its memory depends on neither their
number nor the table's size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparesight.llm.storage import stored


def _gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0)


def _nearest_rows(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each point the place of its nearest centre, without holding all distances at once."""
    return np.concatenate([_gaps(points[i:i + 1024], centres).argmin(axis=1) for i in range(0, len(points), 1024)])


def _means(points: np.ndarray, k: int, rounds: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd's k-means: centroids that have points, and each point's centroid."""
    centres = points[random.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        nearest = _nearest_rows(points, centres)
        used, nearest = np.unique(nearest, return_inverse=True)
        sums = np.zeros((len(used), points.shape[1]))
        np.add.at(sums, nearest, points)
        centres = sums / np.bincount(nearest)[:, None]
    return centres, _nearest_rows(points, centres)


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 7) -> np.ndarray:
    """About ``lists`` centroids; clusters above twice the mean size are split while that parts their points."""
    random = np.random.default_rng(seed)
    most = 2 * -(-len(sample) // lists)
    centres, nearest = _means(sample, min(lists, len(sample)), 8, random)
    done, open_parts = [], [sample[nearest == i] for i in range(len(centres))]
    while open_parts:
        part = open_parts.pop()
        if len(part) > most:
            halves, side = _means(part, 2, 5, random)
            if len(halves) == 2 and 0 < side.sum() < len(side):
                open_parts += [part[side == 0], part[side == 1]]
                continue
        if len(part):
            done.append(part.mean(axis=0))
    return np.array(done)


def regions(centroids: np.ndarray, sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The first region of each list, and over how many it is spread.

    Neighbouring lists share a region while they have at most ``most`` entries
    together. A list that is longer than that is spread over regions of its own.
    """
    found, spread, number = np.zeros(len(centroids), int), np.maximum(-(-sizes.astype(int) // most), 1), 0
    open_parts = [np.arange(len(centroids))]
    while open_parts:
        part = open_parts.pop()
        if len(part) > 1 and sizes[part].sum() > most:
            widest = centroids[part].var(axis=0).argmax()
            part = part[np.argsort(centroids[part, widest], kind="stable")]
            half = np.searchsorted(np.cumsum(sizes[part]), sizes[part].sum() / 2)
            half = min(max(int(half), 1), len(part) - 1)
            open_parts += [part[:half], part[half:]]
        else:
            found[part] = number
            number += spread[part[0]]
    return found, spread


@dataclass
class CentroidGraph:
    """Centroids with links to their nearest neighbours, searched best first."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int = 16) -> CentroidGraph:
        near = [np.argsort(_gaps(centroids[i:i + 256], centroids), axis=1)[:, :degree]
                for i in range(0, len(centroids), 256)]
        return cls(centroids, np.concatenate(near))

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each point, nearest first, and their distances.

        All points walk at once. Each step looks at the neighbours of the best
        centroids so far; the walk ends when no point finds a nearer one. It
        starts from centroids spread over the list, so that separate clusters
        without links between them are reached.
        """
        width = min(width, len(self.centroids))
        starts = np.unique(np.linspace(0, len(self.centroids) - 1, max(width, 64)).astype(int))
        best = starts[np.argsort(_gaps(points, self.centroids[starts]), axis=1)[:, :width]]
        while True:
            seen = np.sort(np.concatenate([best, self.links[best].reshape(len(points), -1)], axis=1), axis=1)
            gaps = ((self.centroids[seen] - points[:, None]) ** 2).sum(axis=2)
            gaps[:, 1:][seen[:, 1:] == seen[:, :-1]] = np.inf
            order = np.argsort(gaps, axis=1, kind="stable")[:, :width]
            found = np.take_along_axis(seen, order, axis=1)
            if np.array_equal(np.sort(found, axis=1), np.sort(best, axis=1)):
                return found, np.sqrt(np.take_along_axis(gaps, order, axis=1))
            best = found


    def within(self, points: np.ndarray, sizes: np.ndarray, least: int, ratio: float) -> list[np.ndarray]:
        """For each point the centroids found within ``ratio`` times its reach, nearest first.

        The reach is the distance at which the nearest lists hold ``least``
        entries together. The walk is repeated with more centroids for points that need them.
        """
        found, todo, width = [None] * len(points), np.arange(len(points)), 16
        while len(todo):
            if 2 * width * self.links.shape[1] >= len(self.centroids):  # the walk would look at most of them anyway
                gaps = np.sqrt(_gaps(points[todo], self.centroids))
                near = np.argsort(gaps, axis=1, kind="stable")
                gaps = np.take_along_axis(gaps, near, axis=1)
            else:
                near, gaps = self.search(points[todo], width)
            enough = (np.cumsum(sizes[near], axis=1) < least).sum(axis=1)
            reach = ratio * gaps[np.arange(len(todo)), np.minimum(enough, near.shape[1] - 1)]
            done = (near.shape[1] == len(self.centroids)) | ((enough < near.shape[1]) & (gaps[:, -1] > reach))
            for i in np.flatnonzero(done):
                found[todo[i]] = near[i][gaps[i] <= max(reach[i], gaps[i, 0])]
            todo, width = todo[~done], width * 4
        return found


def usable(vector: Column) -> Column:
    """Whether a vector is there, not zero, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series, longest: float | None) -> np.ndarray:
    """Vectors as rows; with ``longest`` given, filled up to that length by one more component."""
    rows = np.stack(vectors.to_list()).astype(float)
    if longest is None:
        return np.hstack([rows, np.zeros((len(rows), 1))])
    return np.hstack([rows, np.sqrt(np.maximum(longest ** 2 - (rows ** 2).sum(1), 0))[:, None]])


def _directions(vectors: pd.Series, longest: float) -> np.ndarray:
    """Queries as rows of the common length; their own length does not change the order of their products."""
    points = _matrix(vectors, None)
    return points * (longest / np.linalg.norm(points, axis=1, keepdims=True))


def _exact_neighbours(entries: DataFrame, asked: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """The true neighbours of a few queries: ``query``, its row in ``asked``, and the ``lists`` that hold each one."""
    wanted = np.stack(asked["vector"].to_list()).astype(float)

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            products = wanted @ np.stack(frame["vector"].to_list()).astype(float).T
            most = min(neighbours + 1, products.shape[1])
            top = np.argpartition(-products, most - 1, axis=1)[:, :most]
            q = np.repeat(np.arange(len(wanted)), most)
            yield pd.DataFrame({"query": q, "query_id": asked["id"].to_numpy()[q], "score": products[q, top.ravel()],
                                "ids": frame["ids"].to_numpy()[top.ravel()], "lists": frame["lists"].to_numpy()[top.ravel()]})

    found = entries.select("ids", "vector", "lists").mapInPandas(
        best, "query int, query_id long, score double, ids array<long>, lists array<int>")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.select("query", "query_id", "score", F.explode("ids").alias("id"), "lists").where("id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query", "lists").toPandas())


def _relative_gaps(points: np.ndarray, centroids: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
    """Distances to all centroids, divided by that at which the nearest lists hold ``least`` entries together."""
    gaps = np.sqrt(_gaps(points, centroids))
    order = np.argsort(gaps, axis=1)
    enough = np.minimum((np.cumsum(sizes[order], axis=1) < least).sum(axis=1), len(centroids) - 1)
    reach = np.take_along_axis(gaps, np.take_along_axis(order, enough[:, None], axis=1), axis=1)
    return gaps / np.maximum(reach, 1e-12)


def _best_of_region(entries: list[tuple], queries: pd.DataFrame, most: int, rows: int = 512) -> Iterator[pd.DataFrame]:
    """The best entries for each query in the lists that it asks for: ``query_id, ids, score``.

    ``entries`` has a tuple ``list, ids, matrix`` for each part of a list that came in one batch.
    """
    for start in range(0, len(queries), rows):
        asked = queries.iloc[start:start + rows]
        points, least = np.stack(asked["vector"].to_list()).astype(float), asked["least"].to_numpy()
        ids, wanted = np.array([i[0] for i in asked["ids"]]), asked["lists"].to_list()
        asking = np.repeat(np.arange(len(asked)), [len(w) for w in wanted])
        wanted, found = np.concatenate(wanted), []
        for number, held, matrix in entries:
            q = asking[wanted == number]
            if len(q):
                products = points[q] @ matrix.astype(float).T
                useful = products >= least[q][:, None]
                crowded = np.flatnonzero(np.count_nonzero(useful, axis=1) > most)
                if len(crowded):
                    bar = np.partition(products[crowded], -most, axis=1)[:, -most]
                    useful[crowded] = products[crowded] >= bar[:, None]
                a, b = np.nonzero(useful)
                found.append((ids[q[a]], held[b], products[a, b]))
        if found:
            yield pd.DataFrame(dict(zip(("query_id", "ids", "score"), map(np.concatenate, zip(*found)))))


def _compared(frames: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """The best entries for the queries of each region; a region's entries come before its queries."""
    place, entries = None, []
    for frame in frames:
        for (*at, asks), rows in frame.groupby(["region", "part", "asks"]):  # in the order of the rows
            if at != place:
                place, entries = at, []
            if not asks:
                entries += [(number, own["ids"].to_numpy(), np.stack(own["vector"].to_list()))
                            for number, own in rows.groupby("list")]
            elif entries:
                yield from _best_of_region(entries, rows, most)


def nearest_neighbours(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       neighbours: int = 20, sample_rows: int = 20_000, list_rows: int = 400, most_lists: int = 4096,
                       border_ratio: float = 1.05, copies: int = 3, recall: float = 0.95,
                       measured_queries: int = 250, region_values: int = 8_000_000, region_queries: int = 100_000,
                       first_lists: int = 4) -> DataFrame:
    """The ``neighbours`` rows with the largest inner product found for each row that ``queries`` selects.

    Output ``query_id, rank, id, score``; ties go to the smaller id. Rows
    without an id or a usable vector take no part, and an id that repeats
    counts once, with its smallest vector. Equal vectors are indexed once and
    stand for their smallest ids, so a large group of copies is one entry.
    The centroids are fitted on about ``sample_rows`` rows; all rows are indexed.
    Queries read as many lists as it takes for about ``measured_queries`` of them
    to find the share ``recall`` of their exact neighbours. An empty table, or one without queries, gives no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = stored(rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
                  .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    total, longest = rows.agg(F.count(F.lit(1)), F.max(norm)).first()
    if not total:
        return rows.selectExpr("id AS query_id", "0 AS rank", "id", "0D AS score")
    share = F.xxhash64("id").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    sample = rows.where(share < max(sample_rows / total, 1e-15)).select("vector").toPandas()["vector"]
    if sample.empty:
        sample = rows.limit(1).toPandas()["vector"]
    graph = CentroidGraph.build(balanced_centroids(_matrix(sample, longest), min(most_lists, -(-total // list_rows))))

    @F.pandas_udf("array<int>")
    def homes(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for frame in frames:
            out = []
            for start in range(0, len(frame), 128):
                found, gaps = graph.search(_matrix(frame.iloc[start:start + 128], longest), copies)
                out += [f[g <= border_ratio * g[0]].tolist() for f, g in zip(found, gaps)]
            yield pd.Series(out)

    # no answer needs more than the smallest ids of one vector: the asked number, and one that may be the query
    smallest = Window.partitionBy("vector").orderBy("id")
    entries = (rows.select("id", "vector").withColumn("place", F.row_number().over(smallest))
               .where(F.col("place") <= neighbours + 1).groupBy("vector").agg(F.collect_list("id").alias("ids")))
    indexed = stored(entries.select("ids", "vector", homes("vector").alias("lists")), "posting-lists")
    postings = indexed.select("ids", "vector", F.explode("lists").alias("list"))
    # one small row for each of at most most_lists centroids or so
    counts = postings.groupBy("list").agg(F.count(F.lit(1)).alias("n")).toPandas()
    sizes = np.bincount(counts["list"], counts["n"], len(graph.centroids))
    region, spread = regions(graph.centroids, sizes, max(region_values // len(sample[0]), 1))
    places = rows.sparkSession.createDataFrame([*zip(range(len(region)), region.tolist(), spread.tolist())],
                                               "list int, region int, spread int")

    def relative(vectors: pd.Series) -> np.ndarray:
        return _relative_gaps(_directions(vectors, longest), graph.centroids, sizes, copies * (neighbours + 1))

    asks = rows.where("asks")
    few = asks.where(share < measured_queries / max(asks.count(), 1)).select("id", "vector").toPandas()
    if few.empty:
        few = asks.select("id", "vector").limit(measured_queries).toPandas()
    ratio = 1.0
    if len(few) and len(true := _exact_neighbours(indexed, few, neighbours)):
        gaps = relative(few["vector"])
        needed = [gaps[q, lists].min() for q, lists in zip(true["query"], true["lists"])]
        ratio = max(ratio, float(np.quantile(needed, recall, method="higher")))

    def by_region(lists: np.ndarray) -> list[dict]:
        found = defaultdict(list)
        for number in lists.tolist():
            for at in range(region[number], region[number] + spread[number]):
                found[at].append(number)
        return [{"region": at, "lists": own} for at, own in found.items()]

    @F.pandas_udf("first array<struct<region:int,lists:array<int>>>, rest array<struct<region:int,lists:array<int>>>")
    def near(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [lists for start in range(0, len(frame), 128) for lists in graph.within(
                _directions(frame.iloc[start:start + 128], longest), sizes, copies * (neighbours + 1), ratio * (1 + 1e-9))]
            yield pd.DataFrame({"first": [by_region(lists[:first_lists]) for lists in found],
                                "rest": [by_region(lists[first_lists:]) for lists in found]})

    entry = (postings.join(F.broadcast(places), "list")
             .select((F.col("region") + F.pmod(F.xxhash64("vector"), F.col("spread"))).cast("int").alias("region"),
                     F.lit(False).alias("asks"), "list", "ids", "vector"))
    asked = stored(asks.select("id", "vector", near("vector").alias("near")).select("id", "vector", "near.*"), "asked-lists")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def best(questions: DataFrame) -> DataFrame:
        """The best ids for ``id, vector, region, lists, least`` in those lists; scores below ``least`` are of no use."""
        # where many queries meet, they are dealt to several tasks that hold the same entries
        parts = F.broadcast(questions.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / region_queries).alias("parts")))
        held = entry.join(parts, "region").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        asking = questions.join(parts, "region").select(
            "region", F.lit(True).alias("asks"), F.array("id").alias("ids"), "vector", "lists", "least",
            F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"))
        found = (held.drop("parts").unionByName(asking, allowMissingColumns=True)
                 .repartition("region", "part").sortWithinPartitions("region", "part", "asks", "list")
                 .mapInPandas(lambda frames: _compared(frames, neighbours + 1), "query_id long, ids array<long>, score double"))
        return found.select("query_id", F.explode("ids").alias("id"), "score").where("id != query_id")

    def ranked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)

    # the nearest lists give a full answer, and the others only what is better than its last row
    first = stored(ranked(best(asked.select("id", "vector", F.inline("first"), F.lit(float("-inf")).alias("least")))),
                   "first-neighbours")
    # the same product may differ in its last digits when it is computed among others
    last = first.where(F.col("rank") == neighbours).select(
        F.col("query_id").alias("id"), (F.col("score") - F.abs("score") * 1e-9).alias("least"))
    rest = (asked.where(F.size("rest") > 0).join(last, "id", "left")
            .select("id", "vector", F.inline("rest"), F.coalesce("least", F.lit(float("-inf"))).alias("least")))
    return ranked(first.select("query_id", "id", "score").unionByName(best(rest))).select("query_id", "rank", "id", "score")
