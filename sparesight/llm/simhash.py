"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit ``i`` is set when more than half of the
document's shingle hashes have it set. Documents link when their fingerprints
differ in at most ``max_bits`` bits, and groups are the connected components
of those links.

Pairs are found through a segment-popcount embedding. A fingerprint is cut
into 32 segments of two bits, and each segment is replaced by its number of
set bits. The Manhattan distance between two such vectors never exceeds the
number of differing bits. The vector is laid out as one 64-bit word, each
count written as that many low ones (0, 1, 11), so that the Manhattan distance
is the number of differing bits of two words.

The 32 counts lie on a grid cut into ``max_bits + shared`` bands of dimensions.
Points within Manhattan distance ``max_bits`` differ in at most ``max_bits``
bands, so they share a cell over at least ``shared`` bands. An equi-join on
those cells finds every pair; the Manhattan bound and then the exact number of
differing bits are checked inside the join. That holds for any ``shared``: more
bands give finer cells, of which each point is in more. Their number follows
from the number of points, so that chance meetings do not outgrow the points.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from sparesight.llm.storage import numbered, stored
from sparesight.operators.graphs import connected_components

SEED = 42
SEGMENTS = 32
LEAST_SHARED = 3
EVEN_BITS = 0x5555555555555555


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                if len(words) >= shingle_words else [b" ".join(words)])
    hashes = np.frombuffer(b"".join([xxh64_digest(s, SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column over shingles of lower-cased (A-Z) words, repeats included."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return hashed(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def segment_counts(bits: Column) -> Column:
    """The two-bit segment popcounts of a fingerprint, each written as that many low ones."""
    even = F.lit(EVEN_BITS)
    low = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(even)
    high = bits.bitwiseAND(F.shiftrightunsigned(bits, 1)).bitwiseAND(even)
    return low.bitwiseOR(F.shiftleft(high, 1))


def shared_bands(points: int, max_bits: int) -> int:
    """The number of bands in a cell for which placing and comparing ``points`` takes the fewest rows.

    Two random segments have equal counts with probability 3/8.
    """
    def rows(shared: int) -> float:
        segments = SEGMENTS * shared / (max_bits + shared)
        return comb(max_bits + shared, shared) * (points + points ** 2 / 2 * 0.375 ** segments)
    return min(range(LEAST_SHARED, SEGMENTS - max_bits + 1), key=rows)


def grid_cells(counts: Column, max_bits: int, shared: int) -> Column:
    """All cells over ``shared`` bands that the point lies in, as an array of structs."""
    bands = np.array_split(np.arange(SEGMENTS), max_bits + shared)
    masks = [sum(3 << (2 * int(d)) for band in chosen for d in band)
             for chosen in combinations(bands, shared)]
    return F.array(*[F.struct(F.lit(k).alias("bands"), counts.bitwiseAND(F.lit(_signed(m))).alias("cell"))
                     for k, m in enumerate(masks)])


def close_fingerprints(points: DataFrame, max_bits: int, shared: int = LEAST_SHARED) -> DataFrame:
    """Pairs ``a, b`` of ``id`` whose distinct fingerprints ``bits`` differ in at most ``max_bits`` bits."""
    placed = (points.withColumn("counts", segment_counts(F.col("bits")))
              .select("id", "bits", "counts", F.explode(grid_cells(F.col("counts"), max_bits, shared)).alias("at"))
              .select("id", "bits", "counts", "at.bands", "at.cell"))
    a, b = placed.alias("a"), placed.alias("b")
    near = (F.col("a.bits") < F.col("b.bits")) \
        & (F.bit_count(F.col("a.counts").bitwiseXOR(F.col("b.counts"))) <= max_bits) \
        & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits)
    same_cell = (F.col("a.bands") == F.col("b.bands")) & (F.col("a.cell") == F.col("b.cell"))
    return a.join(b, same_cell & near).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``id, bits, group``, the group named by its smallest id.

    Documents with equal fingerprints meet first, by aggregation, so a large
    group of copies enters the pair search as one point. Null, empty and
    blank texts share the fingerprint zero and link like any other. Repeated
    rows stay. A row with a null id belongs to its group but never names it;
    a group without any id has a null name. Other columns are ignored.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("bits")),
                    "fingerprints")
    points = prints.groupBy("bits").agg(F.min("id").alias("least"))
    # fingerprints are ordered by their smallest id, those without any last, so the first of a component names it
    points = points.select("bits", F.struct(F.col("least").isNull().alias("unnamed"), F.coalesce("least", F.lit(0)).alias("least"),
                                            "bits").alias("id"))
    shared = shared_bands(prints.agg(F.approx_count_distinct("bits")).first()[0], max_bits)
    named = connected_components(close_fingerprints(points, max_bits, shared), "a", "b")
    first = F.coalesce("component", "id")
    groups = (points.join(named, points.id == named.node, "left")
              .select("bits", F.when(~first["unnamed"], first["least"]).alias("group")))
    return prints.join(groups, "bits", "left").select("id", "bits", "group")


def one_of_each_group(docs: DataFrame, text_col: str = "text", shingle_words: int = 3,
                      max_bits: int = 3) -> DataFrame:
    """The documents with one row kept of each near-duplicate group, all columns unchanged.

    Rows are told apart by a number of their own, not by an id column, so repeated ids are handled.
    """
    rows = numbered(docs, "numbered-documents")
    groups = near_duplicate_groups(rows.select("row", F.col(f"doc.{text_col}").alias("text")), "row", "text",
                                   shingle_words, max_bits)
    dropped = groups.where(F.col("id") != F.col("group")).select(F.col("id").alias("row"))
    return rows.join(dropped, "row", "left_anti").select("doc.*")
