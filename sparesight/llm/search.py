"""Ranked lexical search of many items over all documents, with exact results.

A document's score for an item adds up a weight for each term that they share,
higher for rare terms and for frequent ones in short documents. All of it is
integer arithmetic, so the order does not depend on how the work is divided.

The texts are read once. Of each document, only the terms that some item has
are kept, in a table. From that table every task builds posting lists for the
documents it holds and answers all items on them:

- Short lists are worked through term by term. Their summed scores become one
  more list, ordered by document like the others and bounded by its largest sum.
- That list and the long ones are then read document by document. A list whose
  bound, with those of all lesser lists, cannot lift a document among the best
  is no longer read: documents are only looked up in it.

The best documents of all tasks are merged in two steps, so no task receives
what all the others have found for an item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparesight.llm.storage import stored

# Terms consist of ASCII letters and digits and of all characters beyond ASCII. In UTF-8 those are bytes above 127.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TERM_BYTES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, A to Z in lower case; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).lower().split()


@dataclass
class Postings:
    """The documents that hold a term, in ascending order of place, with what the term adds to their scores."""

    places: np.ndarray
    scores: np.ndarray

    @property
    def bound(self) -> int:
        return int(self.scores.max(initial=0))

    def between(self, first: int, last: int) -> slice:
        return slice(*np.searchsorted(self.places, (first, last)))

    def look_up(self, places: np.ndarray) -> np.ndarray:
        """The scores of the given places, 0 where the term is missing."""
        at = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
        return np.where(self.places[at] == places, self.scores[at], 0)


def accumulated(lists: list[Postings]) -> Postings:
    """Several lists as one, with summed scores."""
    places, inverse = np.unique(np.concatenate([x.places for x in lists]), return_inverse=True)
    sums = np.zeros(len(places), np.int64)
    np.add.at(sums, inverse, np.concatenate([x.scores for x in lists]))
    return Postings(places, sums)


class Best:
    """The best documents seen so far; equal scores go by id."""

    def __init__(self, most: int):
        self.most, self.ids, self.scores = most, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A score below this one is of no use."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:self.most]
        self.ids, self.scores = ids[order], scores[order]


def search(lists: list[Postings], ids: np.ndarray, best: Best, short: int, step: int = 4096) -> None:
    """Add the documents with the highest summed scores over the lists to ``best``.

    Lists of at most ``short`` documents are summed up first. Documents are then
    taken in ranges of ``step``, and the bound that ``best`` sets rises from range to range.
    """
    few = [x for x in lists if len(x.places) <= short]
    lists = [x for x in lists if len(x.places) > short] + ([accumulated(few)] if few else [])
    lists.sort(key=lambda x: x.bound)
    bounds = np.cumsum([x.bound for x in lists])
    for first in range(0, len(ids), step):
        # the lists before this one cannot make a document good enough by themselves
        read = int(np.searchsorted(bounds, best.least))
        if read == len(lists):
            return
        sums = np.zeros(min(step, len(ids) - first), np.int64)
        for x in lists[read:]:
            part = x.between(first, first + step)
            sums[x.places[part] - first] += x.scores[part]
        places = np.flatnonzero(sums)
        sums = sums[places]
        for i in range(read - 1, -1, -1):
            hopeful = sums + bounds[i] >= best.least
            places, sums = places[hopeful], sums[hopeful]
            sums = sums + lists[i].look_up(places + first)
        good = sums >= best.least
        best.add(ids[places[good] + first], sums[good])


def _matches(docs: DataFrame, id_col: str, text_col: str, numbers: dict[bytes, int]) -> DataFrame:
    """``id, length`` in terms, and the numbers of the known ``terms`` of each document with their ``times``."""
    @F.pandas_udf("struct<length:long,terms:array<int>,times:array<int>>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = terms_of(text)
            known = [i for i in map(numbers.get, words) if i is not None]
            terms, times = np.unique(np.array(known, np.int32), return_counts=True)
            rows.append((len(words), terms, times.astype(np.int32)))
        return pd.DataFrame(rows, columns=["length", "terms", "times"])

    return stored(docs.where(F.col(id_col).isNotNull())
                  .select(F.col(id_col).cast("long").alias("id"), count(F.col(text_col)).alias("m")).select("id", "m.*"),
                  "searched-terms")


def _answers(matches: DataFrame, wanted: list[np.ndarray], results: int, block_postings: int) -> DataFrame:
    """``item, id, score``: the best documents of every task for each item, given as numbers of its terms."""
    total, length = matches.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = matches.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()
    weights = {term: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for term, n in held}

    def index(frames: list[pd.DataFrame]) -> tuple[np.ndarray, dict[int, Postings]]:
        docs = pd.concat(frames, ignore_index=True)
        # Python's integers, since the product can exceed 64 bits
        size = np.array([10 + 90 * n * total // length for n in docs["length"].tolist()], np.int64)
        terms, times = np.concatenate(docs["terms"].to_list()), np.concatenate(docs["times"].to_list()).astype(np.int64)
        places = np.repeat(np.arange(len(docs)), docs["terms"].map(len))
        order = np.argsort(terms, kind="stable")
        terms, times, places = terms[order], times[order], places[order]
        parts = 1_000_000_000 * times // (1000 * times + 8 * size[places])
        found, starts = np.unique(terms, return_index=True)
        ends = [*starts[1:], len(terms)]
        return docs["id"].to_numpy(), {int(t): Postings(places[a:b], parts[a:b] * weights[int(t)])
                                       for t, a, b in zip(found, starts, ends)}

    def answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(results) for _ in wanted]

        def work(block: list[pd.DataFrame]) -> None:
            ids, lists = index(block)
            for terms, found in zip(wanted, best):
                own = [lists[t] for t in terms if t in lists]
                if own:
                    search(own, ids, found, short=len(ids) // 16)

        block, size = [], 0
        for frame in frames:
            frame = frame[frame["terms"].map(len) > 0]
            if len(frame):
                block.append(frame)
                size += int(frame["terms"].map(len).sum())
            if size >= block_postings:
                work(block)
                block, size = [], 0
        if block:
            work(block)
        yield pd.DataFrame({"item": np.repeat(np.arange(len(best)), [len(b.ids) for b in best]),
                            "id": np.concatenate([b.ids for b in best]), "score": np.concatenate([b.scores for b in best])})

    return matches.mapInPandas(answer, "item int, id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, results: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", block_terms: int = 500_000,
                     block_postings: int = 2_000_000) -> DataFrame:
    """The ``results`` documents with the highest score above 0 for each item: ``item, rank, id, score``.

    Equal scores go by id. With N documents that have terms, L terms in all of
    them, n in the document, df documents that hold a term, and tf times that
    the document has it, each shared term adds w * (10^9 tf div (1000 tf + 8 m)),
    where w = floor(1000 ln((2N + 2) / (2 df + 1))) and m = 10 + 90 n N div L.

    Null and empty texts have no terms and are never found; an item without
    terms, or whose terms no document has, has no rows. Rows without an id are
    left out of both tables. Rows of ``items`` with equal ids are one item;
    rows of ``docs`` with equal ids are documents of their own. Other columns are ignored.
    The items are answered in blocks of about ``block_terms`` terms, each in one pass over the texts.
    """
    @F.pandas_udf("array<string>")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([[w.decode("utf-8", "replace") for w in {*terms_of(text)}] for text in texts])

    wanted = stored(items.where(F.col(item_col).isNotNull())
                    .select(F.col(item_col).alias("item"), F.explode(distinct_terms(F.col(item_text_col))).alias("term"))
                    .distinct(), "wanted-terms")
    blocks = max(1, -(-wanted.count() // block_terms))
    found = []
    for block in range(blocks):
        own = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toPandas()
        numbers = {term: i for i, term in enumerate(own["term"].unique())}
        names, places = np.unique(own["item"], return_inverse=True)
        terms = own["term"].map(numbers).to_numpy(np.int32)
        order = np.argsort(places, kind="stable")
        lists = np.split(terms[order], np.cumsum(np.bincount(places, minlength=len(names)))[:-1]) if len(names) else []
        matches = _matches(docs, id_col, text_col, {term.encode(): i for term, i in numbers.items()})
        names = docs.sparkSession.createDataFrame([(i, name) for i, name in enumerate(names.tolist())],
                                                  f"place int, item {wanted.schema['item'].dataType.simpleString()}")
        answers = _answers(matches, lists, results, block_postings) if lists else \
            docs.sparkSession.createDataFrame([], "item int, id long, score long")
        found.append(answers.withColumnRenamed("item", "place").join(F.broadcast(names), "place").drop("place"))

    best = reduce(DataFrame.unionByName, found).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
    for by in (["item", "part"], ["item"]):
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
    return best.select("item", "rank", "id", "score")
