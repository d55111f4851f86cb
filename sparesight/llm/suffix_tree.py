"""Log-probabilities of texts under a probabilistic suffix tree over words.

A text is a row of words and an end. Frequent words are symbols of their own;
other words share a symbol with all that begin with the same two bytes. The
next symbol depends on a context of up to three symbols before it. A context
is kept as a state when it is frequent enough and its next-symbol distribution
diverges from that of its longest kept suffix. Each distribution is smoothed
with that suffix's, down to the empty context, and a symbol is scored in the
state of the longest kept suffix.

Within its symbol, a word has the share of its count less a discount. What
the discounts leave is the probability of a word with those first bytes that
was never met; all such words count as one.

Words are counted and looked up by joins: each block of documents asks once
for each of its distinct words, so no task or machine needs the whole vocabulary.
Contexts too are counted by Spark: each block asks once for each distinct pair of
a context and its next symbol, so no row for every word is stored or moved. What
makes a word or a context frequent is a fixed count, so the tree grows with the texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparesight.llm.storage import short_lived, stored

DEPTH = 3
MIXER = np.uint64(0x9E3779B97F4A7C15)
START, OTHER = -1, -2


def _indexed(docs: DataFrame, most_words: int, most_tokens: int) -> DataFrame:
    """Blocks of documents: a row per document with its words' numbers, and a row per distinct word of the block."""
    schema = pa.schema([("block", pa.int64()), ("id", pa.int64()), ("learns", pa.bool_()), ("tokens", pa.binary()),
                        ("number", pa.int32()), ("word", pa.string()), ("n", pa.int64())])

    def rows(size: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema],
            schema=schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        numbers: defaultdict = defaultdict()
        numbers.default_factory = numbers.__len__
        learned, size = np.zeros(0, np.int64), 0

        def distinct_words() -> Iterator[pa.RecordBatch]:
            words = [w.decode("utf-8", "replace") for w in numbers]
            n = np.pad(learned, (0, len(words) - len(learned)))
            for start in range(0, len(words), 50_000):
                part = slice(start, start + 50_000)
                size = len(words[part])
                yield rows(size, block=np.full(size, block), number=np.arange(start, start + size), word=words[part],
                           n=n[part])

        for batch in (b.slice(i, 100) for b in batches for i in range(0, len(b), 100)):
            texts, learns = batch.column("text").to_pylist(), batch.column("learns").to_pylist()
            tokens = []
            for text in texts:
                words = (text or "").encode().lower().split()
                words.append(b"")
                tokens.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            learned = np.pad(learned, (0, len(numbers) - len(learned)))
            if any(learns):
                used = np.concatenate([t for t, yes in zip(tokens, learns) if yes])
                learned += np.bincount(used, minlength=len(numbers))
            yield rows(len(texts), block=np.full(len(texts), block), id=batch.column("id"), learns=learns,
                       tokens=[t.tobytes() for t in tokens])
            size += sum(map(len, tokens))
            if len(numbers) > most_words or size > most_tokens:
                yield from distinct_words()
                numbers.clear()
                block, learned, size = block + 1, learned[:0], 0
        yield from distinct_words()

    return docs.select(F.col("id").cast("long"), "text", "learns").mapInArrow(
        index, "block long, id long, learns boolean, tokens binary, number int, word string, n long")


def _with_symbols(words: DataFrame, total: int, least_count: int) -> DataFrame:
    """Add ``symbol``, its probability ``root`` without context, and ``within``, the log10 share of the word in its symbol.

    A symbol is named by the place of its word in the vocabulary, or of the first of its words. Only
    the words' first two bytes are broadcast, of which there are at most 65,792.
    """
    once, twice, frequent = words.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2),
                                      F.count_if(F.col("n") >= least_count)).first()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    own = F.col("n") >= least_count
    keyed = words.withColumn("begins", F.when(~own, F.hex(F.substring(F.col("word").cast("binary"), 1, 2))))
    classes = stored(keyed.where("n > 0 AND begins IS NOT NULL").groupBy("begins")
                     .agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("words"), F.min("place").alias("first")), "word-beginnings")
    symbols = frequent + classes.count() + 1
    size, members = F.coalesce("all", F.lit(0)), F.coalesce("words", F.lit(0))
    share = F.when(own, F.lit(1.0)).when(F.col("n") > 0, (F.col("n") - discount) / (size + 0.5)).otherwise(
        (discount * members + 0.5) / (size + 0.5))
    return (keyed.join(F.broadcast(classes), "begins", "left")
            .select("word", "n", F.when(own, F.col("place")).otherwise(F.coalesce("first", F.lit(OTHER))).alias("symbol"), F.log10(share).alias("within"),
                    ((F.when(own, F.col("n")).otherwise(size) + 0.5) / (total + 0.5 * symbols)).alias("root")))


class _Walk:
    """The symbols of one block's texts, followed through ever longer contexts.

    At each length, the distinct pairs of a context and its next symbol are
    numbered in a fixed order, so a later walk over the same texts finds the
    same numbers. A pair counted often enough is itself a context of the next
    length. ``p`` is the probability of each symbol in its longest kept context.
    """

    def __init__(self, texts: pa.Table) -> None:
        lists = texts.filter(texts["names"].is_valid())
        self.names, roots = (np.frombuffer(lists[c][0].as_buffer(), t) for c, t in (("names", np.int64), ("roots", float)))
        found = [np.frombuffer(t.as_buffer(), np.int32) for t in texts["symbols"]]
        sizes = np.array([len(t) for t in found])
        self.symbols = np.concatenate(found)
        self.begins = np.cumsum(sizes) - sizes
        self.learns = np.repeat(texts["learns"].to_numpy(), sizes)
        self.p = roots[self.symbols]
        self.contexts = np.append(START, self.names)
        self.opens = self.symbols + 1

    def _follow(self) -> None:
        """Pair each symbol with the context that ``opens`` before it; texts begin in context 0."""
        context = np.roll(self.opens, 1)
        context[self.begins] = 0
        self.at = np.flatnonzero(context >= 0).astype(np.int32)
        self.number, pairs = pd.factorize(context[self.at] * np.int64(len(self.names)) + self.symbols[self.at], sort=True)
        self.context, self.symbol = (x.astype(np.int32) for x in np.divmod(pairs, len(self.names)))
        self.heads = np.flatnonzero(np.diff(self.context, prepend=-1))
        self.n = np.bincount(self.number[self.learns[self.at]], minlength=len(pairs))
        self.shorter = np.empty(len(pairs))
        self.shorter[self.number] = self.p[self.at]

    def pairs(self) -> dict[str, np.ndarray]:
        """The pairs to be counted; the first of each context has ``known``, the log2 probability without it."""
        self._follow()
        known = np.full(len(self.n), np.nan)
        known[self.heads] = np.add.reduceat(self.n * np.log2(self.shorter), self.heads)
        return {"number": np.arange(len(self.n), dtype=np.int32), "context": self.contexts[self.context],
                "symbol": self.names[self.symbol], "n": self.n, "known": pa.array(known, from_pandas=True)}

    def learn(self, number: np.ndarray, n: np.ndarray, total: np.ndarray, least_count: int, prior: float) -> None:
        """Take the counts over all texts and the totals of the kept contexts of the next length."""
        self._follow()
        self.n[number] = n
        totals = np.zeros(len(self.n), np.int64)
        totals[number] = total
        totals = np.repeat(totals[self.heads], np.diff(self.heads, append=len(totals)))
        longer = np.where(totals > 0, (self.n + prior * self.shorter) / (totals + prior), self.shorter)
        self.p[self.at] = longer[self.number]
        frequent = self.n >= least_count
        mixed = self.contexts[self.context[frequent]].view(np.uint64)
        mixed = (mixed ^ mixed >> np.uint64(31)) * MIXER + self.names[self.symbol[frequent]].view(np.uint64)
        self.contexts = np.append(START, mixed.view(np.int64))
        self.opens = np.full(len(self.symbols), -1, np.int32)
        self.opens[self.at] = np.where(frequent, np.cumsum(frequent), -1)[self.number]


def _walked(texts: DataFrame, answers: DataFrame, lengths: int, least_count: int, prior: float, result: Callable,
            schema: str) -> DataFrame:
    """``result`` of each block's texts and walk, after the answers for contexts of up to ``lengths`` symbols."""
    def walk(block: pa.Table, answers: pa.Table) -> pa.Table:
        walk = _Walk(block)
        sizes = answers["size"].to_numpy()
        for size in range(1, lengths + 1):
            found = answers.filter(pa.array(sizes == size))
            walk.learn(*(found[c].to_numpy() for c in ("number", "n", "total")), least_count, prior)
        return result(block, walk)

    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(walk, schema)


def _counted(pairs: DataFrame, parts: int) -> DataFrame:
    """The pairs of all blocks added up, in ``parts`` groups of whole pairs.

    A row goes back to a block (``block, number, n``) where other blocks add to its count; the first pair of a
    context always does, with its ``context``. Rows without a block are sums for a context.
    """
    def add(found: pa.Table) -> pa.Table:
        context, symbol, n, known = (found[c].to_numpy() for c in ("context", "symbol", "n", "known"))
        (owner, contexts), (follower, symbols) = pd.factorize(context), pd.factorize(symbol)
        pair = pd.factorize(owner * len(symbols) + follower)[0]
        everywhere = np.bincount(pair, n)[pair]
        first = ~np.isnan(known)
        back = first | (n != everywhere)
        surprise = np.bincount(owner, n * np.log2(np.maximum(everywhere, 1)) - np.where(first, known, 0))
        none = pa.nulls(len(contexts))
        answers = pa.table({"block": found["block"].filter(back), "number": found["number"].filter(back),
                            "context": pa.array(context[back], mask=~first[back]), "n": everywhere[back].astype(np.int64),
                            "surprise": pa.nulls(int(back.sum()), pa.float64())})
        sums = pa.table({"block": none.cast("int64"), "number": none.cast("int32"), "context": contexts,
                         "n": np.bincount(owner, n).astype(np.int64), "surprise": surprise})
        return pa.concat_tables([answers, sums])

    part = F.pmod(F.xxhash64("context", "symbol"), F.lit(parts)).cast("int")
    return pairs.groupBy(part.alias("part")).applyInArrow(add, "block long, number int, context long, n long, surprise double")


def _answers(counted: DataFrame, size: int, least_count: int, least_divergence: float) -> DataFrame:
    """What the blocks do not know of their pairs: counts that other blocks add to, and totals of kept contexts."""
    kept = (counted.where("block IS NULL").groupBy("context").agg(F.sum("n").alias("total"), F.sum("surprise").alias("surprise"))
            .where((F.col("total") >= least_count) & (F.col("surprise") / F.col("total") - F.log2("total") >= least_divergence)))
    back = counted.where("block IS NOT NULL")
    heads = back.where("context IS NOT NULL").join(kept.select("context", "total"), "context", "left")
    return heads.unionByName(back.where("context IS NULL"), allowMissingColumns=True).select(
        "block", F.lit(size).alias("size"), "number", "n", F.coalesce("total", F.lit(0)).alias("total"))


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", learns_col: str = "learns",
                least_count: int = 100, least_divergence: float = 0.02, prior: float = 20.0, block_words: int = 500_000,
                block_tokens: int = 2_000_000) -> DataFrame:
    """One row per document: ``id, learns, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows where ``learns_col`` is true and scores all.
    ``base_score`` is that of single word counts with one half added, words
    that were never met sharing one class. A null or blank text is an end
    alone. Repeated rows are scored, and learned from, one by one. An empty
    table gives an empty result; other columns are ignored.
    """
    with short_lived(docs.sparkSession) as (keep, drop):
        rows = keep(_indexed(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                         F.coalesce(F.col(learns_col), F.lit(False)).alias("learns")),
                             block_words, block_tokens), "indexed-documents")
        asked = rows.where("word IS NOT NULL").select(F.col("block").alias("asking"), "number", "word", "n")
        words = keep(asked.groupBy("word").agg(F.sum("n").alias("n"))
                     .withColumn("place", F.monotonically_increasing_id()), "vocabulary")
        tokens, known = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
        placed = _with_symbols(words, tokens, least_count)

        def look_up(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            answers = answers.sort_values("number")
            n, within, symbol, root = (answers[c].to_numpy() for c in ("n", "within", "symbol", "root"))
            base = np.log10((n + 0.5) / (tokens + 0.5 * (known + 1)))
            names, first, local = np.unique(symbol, return_index=True, return_inverse=True)
            local, rest = local.astype(np.int32), [None] * (len(texts) - 1)
            found = [np.frombuffer(t, np.int32) for t in texts["tokens"]]
            return pd.DataFrame({"block": texts["block"], "id": texts["id"], "learns": texts["learns"],
                                 "n_tokens": [len(t) for t in found], "n_known": [int((n[t] > 0).sum()) for t in found],
                                 "base_score": [base[t].sum() for t in found], "within": [within[t].sum() for t in found],
                                 "symbols": [local[t].tobytes() for t in found],
                                 "names": [names.tobytes(), *rest], "roots": [root[first].tobytes(), *rest]})

        found = asked.drop("n").join(placed, "word").select("asking", "number", "n", "symbol", "within", "root")
        texts = keep(rows.where("tokens IS NOT NULL").select("block", "id", "learns", "tokens").groupBy("block")
                     .cogroup(found.groupBy("asking"))
                     .applyInPandas(look_up, "block long, id long, learns boolean, n_tokens long, n_known long, base_score double, "
                                             "within double, symbols binary, names binary, roots binary"), "symbol-texts")
        drop("indexed-documents")
        drop("vocabulary")

        def pairs(block: pa.Table, walk: _Walk) -> pa.Table:
            found = walk.pairs()
            return pa.table({"block": np.full(len(found["n"]), block["block"][0].as_py()), **found})

        def scores(block: pa.Table, walk: _Walk) -> pa.Table:
            score = block["within"].to_numpy() + np.add.reduceat(np.log10(walk.p), walk.begins)
            return block.select(["id", "learns", "n_tokens", "n_known", "base_score"]).append_column("score", pa.array(score))

        answers = docs.sparkSession.createDataFrame([], "block long, size int, number int, n long, total long")
        for size in range(1, DEPTH + 1):
            asking = _walked(texts.select("block", "learns", "symbols", "names", "roots"), answers, size - 1, least_count, prior,
                             pairs, "block long, number int, context long, symbol long, n long, known double")
            counted = keep(_counted(asking, 8 + tokens // 500_000), f"pairs{size}")
            answers = answers.unionByName(keep(_answers(counted, size, least_count, least_divergence), f"answers{size}"))
            drop(f"pairs{size}")
        scored = stored(_walked(texts, answers, DEPTH, least_count, prior, scores,
                                "id long, learns boolean, n_tokens long, n_known long, base_score double, score double"), "text-scores")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long")).select(
        "id", "learns", "n_tokens", "n_known", "train_tokens", "base_score", "score")
