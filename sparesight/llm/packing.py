"""Packing tokenised documents into sequences of fixed capacity, wasting little room.

Documents of equal length can take each other's place, so the packing is
planned over the number of documents of each length and not over the
documents. That count has at most ``capacity`` rows, whatever the corpus, and
so has the plan's size a bound. Documents then look up their place in the plan
by their length and their rank among documents of that length.

Items above a third of the capacity can share a sequence with at most one
other such item: from the longest down, each is matched with the longest that
still fits. Shorter items, longest first, go into the sequence with the least
room that takes them, and open new sequences only when there is none.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparesight.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from sparesight.llm.storage import stored

RANK_FILE = "byte_bpe_50k.tiktoken"


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(lines.readlines()),
                                 special_tokens={})


def token_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer_dir: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per piece of each document's ids: ``id, piece, start, length, ids_crc32``.

    A document's ids are followed by ``end_id``. Only a document longer than
    ``capacity`` is cut; every piece but the first is then full. A null text
    is an empty one, which leaves the end id alone.
    """
    path = os.path.join(tokenizer_dir, RANK_FILE)

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(texts: pd.Series) -> pd.Series:
        encoding = _encoding(path)

        def of(text: str | None) -> list[dict]:
            ids = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()), end_id).astype("<u4")
            edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            return [{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])}
                    for i, (a, b) in enumerate(zip(edges, edges[1:]))]
        return texts.map(of)

    return (docs.select(F.col(id_col).alias("id"), F.explode(cut(F.col(text_col))).alias("cut"))
            .select("id", "cut.*"))


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` items of each length, as runs of items.

    Each run has ``length, first rank, items, first sequence, items per
    sequence, offset``: the item of rank ``first rank + i`` goes to sequence
    ``first sequence + i // items per sequence``, at ``offset + i % items per
    sequence * length``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    placed = np.zeros(capacity + 1, np.int64)
    room: dict[int, list[tuple[int, int]]] = {}
    runs, opened = [], 0

    def place(length: int, items: int, sequence: int, each: int, offset: int) -> None:
        runs.append((length, placed[length], items, sequence, each, offset))
        placed[length] += items
        left[length] -= items

    small = capacity // 3
    for length in range(capacity, small, -1):
        while left[length]:
            fitting = np.flatnonzero(left[small + 1:min(capacity - length, length) + 1])
            other = int(fitting[-1]) + small + 1 if len(fitting) else 0
            if other == length and left[length] == 1:
                other = int(fitting[-2]) + small + 1 if len(fitting) > 1 else 0
            n = int(left[length] // 2 if other == length else min(left[length], left[other]) if other else left[length])
            place(length, n, opened, 1, 0)
            if other:
                place(other, n, opened, 1, length)
            room.setdefault(capacity - length - other, []).append((opened, n))
            opened += n
    for length in range(small, 0, -1):
        while left[length]:
            gap = min((g for g in room if g >= length and room[g]), default=capacity)
            if room.get(gap):
                first, n = room[gap].pop()
            else:
                first, n = opened, -(-int(left[length]) // (capacity // length))
                opened += n
            each = gap // length
            used = min(n, int(left[length]) // each)
            if used:
                place(length, used * each, first, each, capacity - gap)
                room.setdefault(gap - each * length, []).append((first, used))
            elif used < n:
                rest, used = int(left[length]), 1
                place(length, rest, first, each, capacity - gap)
                room.setdefault(gap - rest * length, []).append((first, 1))
            if used < n:
                room.setdefault(gap, []).append((first + used, n - used))
    return np.array(sorted(runs), np.int64).reshape(-1, 6)


def ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``: the place of each piece among the pieces of its length, from 0.

    Pieces of one length are ranked in as many groups as there are shuffle
    partitions, so a length that most pieces have is not one task's work.
    """
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("length", "share").orderBy("id", "piece", "ids_crc32")
    return (dealt.withColumn("place", F.row_number().over(within) - 1).join(firsts, ["length", "share"])
            .withColumn("rank", F.col("first") + F.col("place")).drop("share", "place", "first"))


def packed(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there.

    Sequences are filled from 0 without gaps. Rows with equal ids are packed
    one by one. An empty table gives an empty result; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, capacity, end_id, tokenizer_dir, id_col, text_col), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def located(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        starts = plan[:, 0] << 48 | plan[:, 1]
        run = plan[np.searchsorted(starts, lengths.to_numpy() << 48 | ranks.to_numpy(), side="right") - 1]
        nth = ranks.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + nth // run[:, 4],
                             "offset": run[:, 5] + nth % run[:, 4] * run[:, 0]})

    return (ranked(pieces).withColumn("at", located("length", "rank"))
            .select("id", "piece", "start", "length", "ids_crc32", "at.*"))
