"""Passages that repeat across documents, wherever in a line they begin or end.

Texts are compared in two ways. Equal stretches are found by windows of
``least_words`` words, whose borders do not depend on lines or sentences. Of every
``NEIGHBOURS`` windows in a row the one with the least hash is looked up, so two
texts that share ``least_words + NEIGHBOURS - 1`` words in a row always meet. The
windows that begin a line or a sentence are looked up too, so a shorter equal
sentence between two edited ones is found as well. From there the stretch is followed word by word in both directions, to its exact ends.

Edited passages are found paragraph by paragraph. A paragraph is a line of at
least ``least_words`` words.

The signature of a paragraph is a MinHash over the set of its
five-word shingles, cut into bands of two values. Six bands let a pair of
similarity 0.8 collide with a probability of 99.8 %. Colliding ones are joined,
the Jaccard similarity of their shingle sets is checked, and similar ones form
classes by connected components. The first of a class stays and the others are
removed, provided that they lie in a run of repeated text of at least
``least_run_words`` words, so short texts that many documents share are left
alone. Up to ``MOST_GAP_WORDS`` other words, such as one edited sentence, do not
end a run, but do not count either.

Paragraphs and windows are named by a 64-bit hash of their lower-cased words and
shingles by 32 bits; copies share a name and enter the pair search once. Words
around a window are compared by 16 bits each.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sparesight.llm.storage import numbered, short_lived, stored
from sparesight.operators.graphs import connected_components

SHINGLE_WORDS = 5
BANDS = 6
BAND_VALUES = 2
NEIGHBOURS = 24
MOST_GAP_WORDS = 20
MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, (BANDS, BAND_VALUES), dtype=np.uint64) * 2 + 1
MIXER = np.uint64(0x9E3779B97F4A7C15)
SENTENCE_ENDS = tuple(x.encode() for x in (".", "!", "?", "|", '."', '!"', '?"', ".)", "。", "！", "？", "।", "؟"))
LAST_BYTES = frozenset(end[-1] for end in SENTENCE_ENDS)
WORD = re.compile(rb"[^ \t-\r]+")


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each place where ``size`` words in a row begin, from the words' own hashes."""
    count = max(len(hashes) - size + 1, 0)
    total = hashes[:count].copy()
    for i in range(1, size):
        total = total * MIXER + hashes[i:i + count]
    total = (total ^ total >> np.uint64(29)) * MIXER
    return total ^ total >> np.uint64(32)


def chosen_windows(names: np.ndarray) -> np.ndarray:
    """The places of the least of every ``NEIGHBOURS`` windows in a row; of fewer windows, the least."""
    if len(names) <= NEIGHBOURS:
        return np.array([names.argmin()] if len(names) else [], np.int64)
    least = np.lib.stride_tricks.sliding_window_view(names, NEIGHBOURS).argmin(axis=1) + np.arange(len(names) - NEIGHBOURS + 1)
    return least[np.flatnonzero(np.diff(least, prepend=-1))]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Band values of shingle sets that are not empty, as one row of signed integers for each."""
    values = np.concatenate(sets).astype(np.uint64) + np.uint64(1)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        for a in MULTIPLIERS[band]:
            mixed = values * a
            least = np.minimum.reduceat((mixed ^ mixed >> np.uint64(31)) * MIXER, starts)
            out[:, band] = (out[:, band] ^ least) * MIXER + np.uint64(band)
    return out.view(np.int64)


def _cut(docs: DataFrame, least_words: int) -> DataFrame:
    """A row for each paragraph, with bands and shingles, and one for each text, with its chosen windows.

    ``at`` and ``to`` bound a paragraph as places among the words of the text;
    ``places`` has where windows begin. ``words`` has 16 bits for each word and
    ``lines`` the first word and the number of every line that is not blank.
    """
    fields = {"whole": pa.bool_(), "at": pa.int32(), "to": pa.int32(), "paragraph": pa.int32(), "name": pa.int64(), "bands": pa.list_(pa.int64()),
              "shingles": pa.binary(), "row": pa.int64(), "places": pa.list_(pa.int32()), "names": pa.list_(pa.int64()),
              "words": pa.binary(), "lines": pa.binary()}

    def parts(text: str | None, row: int) -> Iterator[dict]:
        lines = [line.split() for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")]
        words = [word for line in lines for word in line]
        hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        shingles = (window_hashes(hashes, SHINGLE_WORDS) >> np.uint64(32)).astype(np.uint32)
        begins, begin = [], 0
        for number, line in enumerate(lines):
            end = begin + len(line)
            if line:
                begins.append((begin, number))
            if len(line) >= least_words:
                name = xxh64_intdigest(b" ".join(line))
                yield {"whole": False, "at": begin, "to": end, "paragraph": number, "name": name - (1 << 64) * (name >> 63),
                       "shingles": np.unique(shingles[begin:end - SHINGLE_WORDS + 1])}
            begin = end
        names = window_hashes(hashes, least_words)
        starts = {begin for begin, _ in begins}
        starts.update(i for i, word in enumerate(words, 1) if word[-1] in LAST_BYTES and word.endswith(SENTENCE_ENDS))
        places = np.union1d(chosen_windows(names), [i for i in starts if i < len(names)]).astype(np.int64)
        if len(places):
            yield {"whole": True, "row": row, "places": places, "names": names[places].view(np.int64),
                   "words": (hashes >> np.uint64(48)).astype(np.uint16).tobytes(), "lines": np.array(begins, np.int32).tobytes()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in (b.slice(i, 200) for b in batches for i in range(0, len(b), 200)):
            owners, units = [], []
            for owner, text in enumerate(batch.column("text").to_pylist()):
                units += parts(text, row + owner)
                owners += [owner] * (len(units) - len(owners))
            row += len(batch)
            signed = [unit for unit in units if "shingles" in unit]
            if signed:
                for unit, bands in zip(signed, signatures([unit["shingles"] for unit in signed])):
                    unit["bands"], unit["shingles"] = bands, unit["shingles"].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owners, pa.int64())),
                 *(pa.array([unit.get(name) for unit in units], kind) for name, kind in fields.items())], names=["id", *fields])

    return docs.select("id", "text").mapInArrow(
        cut, f"id {docs.schema['id'].dataType.simpleString()}, whole boolean, at int, to int, paragraph int, name long, bands array<long>, "
             "shingles binary, row long, places array<int>, names array<long>, words binary, lines binary")


def equal_words(a: bytes, b: bytes) -> int:
    """How many words two rows of 16-bit word hashes have in common from their beginning on."""
    if a.startswith(b) or b.startswith(a):
        return min(len(a), len(b)) // 2
    x, y = (np.frombuffer(side, np.uint16, min(len(a), len(b)) // 2) for side in (a, b))
    return int((x != y).argmax())


def equal_last_words(a: bytes, b: bytes) -> int:
    """How many words two rows of 16-bit word hashes have in common up to their end."""
    if a.endswith(b) or b.endswith(a):
        return min(len(a), len(b)) // 2
    size = min(len(a), len(b))
    x, y = (np.frombuffer(side[len(side) - size:], np.uint16) for side in (a, b))
    return int((x != y)[::-1].argmax())


def alike(a: set | np.ndarray, b: set | np.ndarray, shared: int, least: float) -> bool:
    """Whether two shingle sets with ``shared`` common members have at least the given Jaccard similarity."""
    return shared >= least * (len(a) + len(b) - shared)


def similar_within(rows: list[tuple[int, bytes]], least: float, joined: Iterable[int] = ()
                   ) -> Iterator[tuple[int, int]]:
    """Links that join all paragraphs of a group which similar pairs connect; pairs joined already are skipped.

    ``joined`` has the places of rows that are known to be connected.
    """
    sets = [(name, set(np.frombuffer(shingles, np.uint32).tolist())) for name, shingles in rows]
    root = list(range(len(sets)))
    for i in joined:
        root[i] = -1
    for i, (name, own) in enumerate(sets):
        for j in range(i):
            if root[j] != root[i] and alike(own, sets[j][1], len(own & sets[j][1]), least):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
                yield name, sets[j][0]


def _met(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The rows whose ``key`` occurs with differing values; each row moves once."""
    same = Window.partitionBy(key)
    return (rows.withColumn("lo", F.min(value).over(same)).withColumn("hi", F.max(value).over(same))
            .where("lo != hi").drop("lo", "hi"))


def _crowded(members: DataFrame, sizes: DataFrame, shingles: DataFrame, least: float, keep: Callable) -> DataFrame:
    """The members of crowded buckets, and whether each is similar to the bucket's ``pivot``."""
    @F.pandas_udf("boolean")
    def near(own: pd.Series, pivots: pd.Series) -> pd.Series:
        sets = [(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) for a, b in zip(own, pivots)]
        return pd.Series([alike(a, b, len(np.intersect1d(a, b, assume_unique=True)), least) for a, b in sets],
                         dtype=bool)

    return keep(members.join(sizes, "bucket").join(shingles, "name")
                .join(shingles.toDF("pivot", "pivot_shingles"), "pivot")
                .select("bucket", "name", "pivot", near("shingles", "pivot_shingles").alias("near")), "crowded-buckets")


def _dealt(crowded: DataFrame, block_rows: int) -> DataFrame:
    """Crowded buckets as pairs of blocks, in which members unlike the pivot meet all members."""
    blocks = (crowded.groupBy("bucket")
              .agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("all"),
                   F.ceil(F.count_if(~F.col("near")) / block_rows).alias("rest")).where("rest > 0"))
    rows = crowded.join(blocks, "bucket").withColumn("hash", F.xxhash64("name"))

    def every(n: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    as_member = rows.select("bucket", "name", "near", F.expr("pmod(hash, all)").alias("x"), every("rest").alias("y"))
    as_rest = rows.where("NOT near").select("bucket", "name", "near", every("all").alias("x"),
                                            F.expr("pmod(hash, rest)").alias("y"))
    return (as_member.unionByName(as_rest).distinct()
            .select("name", "near", F.xxhash64("bucket", "x", "y").alias("at")))


def similar_paragraphs(pieces: DataFrame, least: float, block_rows: int = 1000, keep: Callable = stored) -> DataFrame:
    """Links ``a, b`` between names of differing paragraphs, enough to connect all similar ones.

    Only buckets where differing paragraphs meet are looked at. In one with
    more than ``block_rows`` paragraphs, each is first compared with one of
    them, the pivot. Those similar to it are connected and need no comparison
    with each other, so a large group of near copies takes one comparison for
    each copy. The others are compared with all members, in blocks. ``keep``
    stores the tables that the result is computed from.
    """
    banded = pieces.select("name", F.explode("bands").alias("bucket"))
    members = keep(_met(banded, "bucket", "name").distinct(), "colliding-paragraphs")
    # copies are reduced to one row in every task before any row moves, and only then joined
    shingles = keep(pieces.groupBy("name").agg(F.first("shingles").alias("shingles"))
                    .join(members.select("name").distinct(), "name", "left_semi"), "colliding-shingles")
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("name").alias("pivot"))
    crowded = _crowded(members, sizes.where(F.col("n") > block_rows), shingles, least, keep)
    small = (members.join(sizes.where(F.col("n") <= block_rows), "bucket")
             .select("name", F.lit(False).alias("near"), F.xxhash64("bucket").alias("at")))
    dealt = small.unionByName(_dealt(crowded, block_rows)).join(shingles, "name").select("at", "name", "shingles", "near")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        for _, group in groupby(rows, key=lambda row: row[0]):
            group = [*group]
            links = [*similar_within([row[1:3] for row in group], least, [i for i, row in enumerate(group) if row[3]])]
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    links = dealt.repartition("at").sortWithinPartitions("at", "name").mapInPandas(compare, "a long, b long")
    return links.unionByName(crowded.where("near AND name != pivot").select(F.col("name").alias("a"), F.col("pivot").alias("b")))


def _surrounded(texts: DataFrame, least_words: int) -> DataFrame:
    """The windows that several documents have, each with the words around it and the lines that these are in.

    A window that two texts share and chose both is less than ``NEIGHBOURS`` words from either end of what they share there.
    """
    windows = texts.select("id", "row", F.explode(F.arrays_zip("places", "names")).alias("w")).select(
        "id", "row", F.col("w.places").alias("at"), F.col("w.names").alias("name"))
    held = (_met(windows, "name", "id").groupBy("row").agg(F.collect_list("at").alias("places"), F.collect_list("name").alias("names")))

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 200) for b in batches for i in range(0, len(b), 200)):
            owners, rows = [], []
            for owner, (places, names, words, lines) in enumerate(zip(*(
                    batch.column(c).to_pylist() for c in ("places", "names", "words", "lines")))):
                begins = np.frombuffer(lines, np.int32)[::2]
                lows = np.maximum(np.array(places) - NEIGHBOURS, 0)
                highs = np.minimum(np.array(places) + least_words + NEIGHBOURS, len(words) // 2)
                kept = zip(np.searchsorted(begins, lows, "right").tolist(), np.searchsorted(begins, highs, "left").tolist())
                rows += [(at, name, words[2 * low:2 * at], words[2 * (at + least_words):2 * high], lines[8 * (a - 1):8 * b])
                         for at, name, low, high, (a, b) in zip(places, names, lows.tolist(), highs.tolist(), kept)]
                owners += [owner] * len(places)
            kinds = {"at": pa.int32(), "name": pa.int64(), "before": pa.binary(), "after": pa.binary(), "lines": pa.binary()}
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owners, pa.int64())),
                                              *(pa.array(c, k) for c, k in zip(columns, kinds.values()))], names=["id", *kinds])

    return held.join(texts.select("row", "id", "words", "lines"), "row").select("id", "places", "names", "words", "lines").mapInArrow(
        surround, f"id {texts.schema['id'].dataType.simpleString()}, at int, name long, before binary, after binary, lines binary")


def _stretches(windows: DataFrame, least_words: int) -> DataFrame:
    """What each window's text shares with the first that has the window, line by line: ``id, start, end, paragraph, first, copy``.

    The first itself is compared with the last.
    """
    @F.pandas_udf("array<struct<start:int,end:int,paragraph:int,first_paragraph:int>>")
    def shared(at: pd.Series, before: pd.Series, after: pd.Series, lines: pd.Series, other_at: pd.Series,
               other_before: pd.Series, other_after: pd.Series, other_lines: pd.Series) -> pd.Series:
        out = []
        for a, left, right, own, there, other_left, other_right, others in zip(
                at, before, after, lines, other_at, other_before, other_after, other_lines):
            start, end = a - equal_last_words(left, other_left), a + least_words + equal_words(right, other_right)
            own, others = (np.frombuffer(x, np.int32).tolist() for x in (own, others))
            found = []
            for begin, number, following in zip(own[::2], own[1::2], [*own[2::2], end]):
                x, y = max(begin, start), min(following, end)
                if x < y:
                    line = bisect_right(others[::2], x - a + there) - 1
                    found.append({"start": x, "end": y, "paragraph": number, "first_paragraph": others[2 * line + 1]})
            out.append(found)
        return pd.Series(out, dtype=object)

    # places first, so that the words around are only carried along
    ends = windows.groupBy("name").agg(F.min(F.struct("id", "at")).alias("first"), F.max(F.struct("id", "at")).alias("last"))
    known = windows.join(ends, "name").withColumn("in_first", F.col("id") == F.col("first.id"))
    here = F.struct("id", "at")
    side = F.struct("at", "before", "after", "lines")
    sides = (known.where((here == F.col("first")) | (here == F.col("last"))).groupBy("name")
             .agg(F.max(F.when(here == F.col("first"), side)).alias("of_first"),
                  F.max(F.when(here == F.col("last"), side)).alias("of_last")))
    met = known.join(sides, "name").withColumn("other", F.when(F.col("in_first"), F.col("of_last")).otherwise(F.col("of_first")))
    places = shared("at", "before", "after", "lines", "other.at", "other.before", "other.after", "other.lines")
    first_paragraph = F.when(F.col("in_first"), F.col("place.paragraph")).otherwise(F.col("place.first_paragraph"))
    return (met.select("id", "at", "first", "in_first", F.explode(places).alias("place"))
            .select("id", "place.start", "place.end", "place.paragraph",
                    F.struct("first.id", first_paragraph.alias("paragraph")).alias("first"),
                    (~F.col("in_first") | (F.col("at") >= F.col("first.at") + least_words)).alias("copy")))


def _repeated_lines(pieces: DataFrame, least: float, keep: Callable) -> DataFrame:
    """The paragraphs that several documents have, alike or equal, with their ``class``."""
    with short_lived(pieces.sparkSession) as (keep_for_links, _):
        links = similar_paragraphs(pieces, least, keep=keep_for_links)
        classes = keep(connected_components(links, "a", "b"), "paragraph-classes")
    names = pieces.groupBy("name").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    named = (names.join(classes, names["name"] == classes["node"], "left")
             .withColumn("class", F.coalesce("component", "name")).drop("node", "component"))
    shared = named.groupBy("class").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).where("lo != hi").select("class")
    repeated = named.select("name", "class").join(shared, "class")
    return pieces.select("id", "at", "to", "paragraph", "name").join(repeated, "name").drop("name")


def _repeated_units(docs: DataFrame, id_col: str, text_col: str, least: float, least_words: int,
                    least_run_words: int) -> DataFrame:
    """The units in long enough runs: ``id, start, end, paragraph, first, copy`` and ``before``, where earlier ones end."""
    with short_lived(docs.sparkSession) as (keep, _):
        with short_lived(docs.sparkSession) as (keep_for_windows, drop):
            texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            parts = keep_for_windows(_cut(texts, least_words), "paragraphs", by="whole")
            pieces = parts.where("NOT whole").select("id", "at", "to", "paragraph", "name", "bands", "shingles")
            members = keep(_repeated_lines(pieces, least, keep_for_windows), "repeated-paragraphs")
            drop("paragraphs", "whole=false")
            windows = keep(_surrounded(parts.where("whole"), least_words), "repeated-windows")
        firsts = members.groupBy("class").agg(F.min(F.struct("id", "at", "to", "paragraph")).alias("first"))
        lines = (members.join(firsts, "class")
                 .select("id", F.col("at").alias("start"), F.col("to").alias("end"), "paragraph",
                         F.struct("first.id", "first.paragraph").alias("first"),
                         ((F.col("id") != F.col("first.id")) | (F.col("at") >= F.col("first.to"))).alias("copy")))
        found = stored(lines.unionByName(_stretches(windows, least_words)), "repeated-places")
    order = Window.partitionBy("id").orderBy("start", "end")
    runs = (found.withColumn("before", F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("run", F.count_if(F.col("start") - F.col("before") > MOST_GAP_WORDS)
                        .over(order.rowsBetween(Window.unboundedPreceding, 0))))
    run = Window.partitionBy("id", "run")
    new_words = F.greatest(F.col("end") - F.greatest("start", F.coalesce("before", F.lit(0))), F.lit(0))
    return (runs.withColumn("run_words", F.sum(new_words).over(run))
            .where(F.col("run_words") >= least_run_words)
            .select("id", "start", "end", "paragraph", "first", "copy", "before"))


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8,
                        least_words: int = 8, least_run_words: int = 50) -> DataFrame:
    """One row for each line with text of a passage that other documents have too.

    Output ``id, paragraph, n_words, first_id, first_paragraph, removed``: the
    line number, how many of its words are repeated, and the first line (by
    id, then line) that has them. ``removed`` tells whether any of them are
    copies of earlier text. Repeats within one document alone do not count.
    Null and empty texts and rows with a null id have no paragraphs; rows with
    equal ids count as one document. Other columns are ignored.
    """
    units = _repeated_units(docs, id_col, text_col, least, least_words, least_run_words)
    new_words = F.greatest(F.col("end") - F.greatest("start", "before"), F.lit(0))
    return (units.groupBy("id", "paragraph")
            .agg(F.sum(new_words).cast("int").alias("n_words"), F.min("first").alias("first"), F.max("copy").alias("removed"))
            .select("id", "paragraph", "n_words", F.col("first.id").alias("first_id"),
                    F.col("first.paragraph").alias("first_paragraph"), "removed"))


def without_units(text: str, units: list[dict], least_words: int) -> str:
    """The text without the words of copies, and without fewer than ``least_words`` other words between two copies.

    Words of units that are no copies stay, unless a copy has them too. Of the
    blanks around a cut, those with more line breaks stay.
    """
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in WORD.finditer(raw)]
    cut, first = np.zeros(len(places), bool), np.zeros(len(places), bool)
    for u in units:
        (cut if u["copy"] else first)[u["start"]:u["end"]] = True
    gone = np.flatnonzero(cut)
    for a, b in zip(gone[:-1], gone[1:]):
        if 1 < b - a <= least_words and not first[a + 1:b].any():
            cut[a + 1:b] = True
    kept = np.flatnonzero(~cut)
    if not len(kept):
        return ""
    out = [raw[:places[0][0]] if kept[0] == 0 else b""]
    for a, b in zip(kept, [*kept[1:], None]):
        out.append(raw[slice(*places[a])])
        if b is None:
            out.append(raw[places[a][1]:] if a == len(places) - 1 else b"")
        else:
            out.append(max(raw[places[a][1]:places[a + 1][0]], raw[places[b - 1][1]:places[b][0]],
                           key=lambda blanks: blanks.count(b"\n")))
    return b"".join(out).decode("utf-8", "surrogatepass")


def without_repeated(docs: DataFrame, text_col: str = "text", length_col: str | None = None, least: float = 0.8,
                     least_words: int = 8, least_run_words: int = 50) -> DataFrame:
    """The documents without the copies of earlier passages, all other columns unchanged.

    A document that loses all its text is dropped. ``length_col`` is set to
    the new text's length. Rows are told apart by a number of their own.
    """
    @F.pandas_udf("string")
    def shortened(texts: pd.Series, units: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_units(t, u, least_words) for t, u in zip(texts, units)], dtype=object)

    rows = numbered(docs, "numbered-documents")
    cuts = (_repeated_units(rows.select("row", F.col(f"doc.{text_col}").alias("text")), "row", "text", least,
                            least_words, least_run_words)
            .groupBy("id").agg(F.collect_list(F.struct("start", "end", "copy")).alias("cut"))
            .where(F.exists("cut", lambda u: u["copy"])).withColumnRenamed("id", "row"))
    text = F.col(f"doc.{text_col}")
    # only texts that lose something go through Python
    joined = (rows.join(cuts, "row", "left")
              .withColumn("left", shortened(F.when(F.col("cut").isNotNull(), text), F.col("cut")))
              .withColumn("text", F.when(F.col("cut").isNull(), text).otherwise(F.col("left")))
              .where("cut IS NULL OR trim(text) != ''"))
    doc = F.col("doc").withField(text_col, F.col("text"))
    if length_col:
        doc = doc.withField(length_col, F.when(F.col("cut").isNull(), F.col(f"doc.{length_col}"))
                            .otherwise(F.length("text").cast("long")))
    return joined.select(doc.alias("doc")).select("doc.*")
