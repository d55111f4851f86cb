"""Text quality by a small neural network over word vectors.

Every word has a random sparse index vector. Its word vector is the sum of the
index vectors of its neighbours, two on either side, over all texts; words that
stand in similar company get similar vectors. A word is a run of letters, digits
and characters outside ASCII, or a run of other characters, so symbols and
broken text keep company of their own. Words are dealt to a fixed number of
slots by a hash, which keeps the table of vectors small whatever the vocabulary.

A text is pooled into the mean and the spread of its words' vectors, and into
how alike the vectors of successive words are. A network with two layers,
trained on a bounded sample of labelled texts, turns those into a score. Texts kept out of the training set the temperature that makes the
scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparesight.llm.storage import stored

SIZE = 48
SLOTS = 1 << 14
NONZERO = 6
REACH = 2
POOLED = 2 * SIZE + 3
CHUNK_BYTES = 500_000
CHUNK_WORDS = 8192
# What each byte is: 0 a blank, 1 part of a word, 2 a symbol, 3 the mark between texts.
KINDS = np.array([0 if b in b" \t\n\v\f\r" else 3 if b == 0 else 1 if b > 127 or chr(b).isalnum() or b == 95 else 2
                  for b in range(256)], np.int8)
FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64) * (KINDS > 0)


def index_vectors(seed: int = 3) -> np.ndarray:
    """A random vector with ``NONZERO`` entries of 1 or -1 for each slot; slot 0 stands for no word."""
    random = np.random.default_rng(seed)
    places = random.random((SLOTS, SIZE)).argsort(axis=1)[:, :NONZERO]
    vectors = np.zeros((SLOTS, SIZE), np.int8)
    np.put_along_axis(vectors, places, random.choice(np.array([-1, 1], np.int8), places.shape), axis=1)
    vectors[0] = 0
    return vectors


def word_slots(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each word in a text's bytes, 0 for a mark, and where each begins.

    A word's hash is the sum of its bytes' values, each times a power of
    ``FACTOR`` that grows with the byte's place in the word.
    """
    kinds = KINDS[data]
    begins = np.flatnonzero((kinds > 0) & (np.diff(kinds, prepend=np.int8(0)) != 0))
    if not len(begins):
        return np.zeros(0, np.int32), begins
    powers = np.multiply.accumulate(np.full(len(data), FACTOR, np.uint64))
    back = np.multiply.accumulate(np.full(len(data), pow(FACTOR, -1, 1 << 64), np.uint64))
    hashes = np.add.reduceat(BYTE_VALUES[data] * powers, begins) * back[begins]
    slots = 1 + (hashes ^ hashes >> np.uint64(32)) % np.uint64(SLOTS - 1)
    return np.where(kinds[begins] == 3, 0, slots).astype(np.int32), begins


def in_chunks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The slots of the words of consecutive texts, and where each text begins; ``REACH`` zeros follow each text.

    A text longer than a chunk comes in one chunk of its own.
    """
    mark = b" \0" * REACH + b" "
    parts, size = [], 0
    for i, text in enumerate(texts, 1):
        parts.append((text or "").encode("utf-8", "surrogatepass") + mark)
        size += len(parts[-1])
        if size >= CHUNK_BYTES or i == len(texts):
            words, begins = word_slots(np.frombuffer(b"".join(parts), np.uint8))
            yield words, np.searchsorted(begins, np.cumsum([0, *map(len, parts[:-1])]))
            parts, size = [], 0


def add_company(sums: np.ndarray, words: np.ndarray, index: np.ndarray) -> None:
    """Add the index vectors of each word's neighbours to the word's row of ``sums``."""
    for start in range(0, len(words), CHUNK_WORDS):
        first = max(start - REACH, 0)
        own = index[words[first:start + CHUNK_WORDS + REACH]]
        near = np.zeros_like(own)
        for i in range(1, REACH + 1):
            near[i:] += own[:-i]
            near[:-i] += own[i:]
        part = words[start:start + CHUNK_WORDS]
        order = np.argsort(part, kind="stable")
        found, begins = np.unique(part[order], return_index=True)
        sums[found] += np.add.reduceat(near[start - first:][:len(part)][order], begins, axis=0, dtype=np.int64)
    sums[0] = 0


def learn_word_vectors(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """The vector of each slot from the company of its words in all texts, of length 1 (0 for slots without company)."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, sums = index_vectors(), np.zeros((SLOTS, SIZE), np.int64)
        for frame in frames:
            for words, _ in in_chunks(frame["text"]):
                add_company(sums, words, index)
        used = np.flatnonzero(sums.any(axis=1))
        if len(used):
            yield pd.DataFrame({"slot": used, "sums": list(sums[used])})

    rows = (texts.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
            .mapInPandas(count, "slot int, sums array<long>").groupBy("slot")
            .agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(SIZE)]).alias("sums")).toPandas())
    vectors = np.zeros((SLOTS, SIZE), np.float32)
    if len(rows):  # one row for each slot at most
        sums = np.stack(rows["sums"].to_list()).astype(float)
        vectors[rows["slot"]] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    return vectors


def pooled(texts: pd.Series, vectors: np.ndarray) -> np.ndarray:
    """``POOLED`` numbers for each text, zeros for a text without words.

    They are the mean and the standard deviation of the word vectors, and the
    mean cosine of successive words, plain and to the powers 4 and 16: the higher
    the power, the more it is a matter of equal words only.
    """
    rows = []
    for words, starts in in_chunks(texts):
        sums = np.zeros((len(starts), POOLED))
        for at in range(0, len(words), CHUNK_WORDS):  # small pieces keep the sums exact enough and the processor's cache in use
            own = vectors[words[at:at + CHUNK_WORDS + 1]]
            alike = np.append(np.einsum("ij,ij->i", own[:-1], own[1:]), np.float32(0))[:CHUNK_WORDS]
            own = own[:CHUNK_WORDS]
            first, last = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, at + len(own))
            begins = np.maximum(starts[first:last] - at, 0)
            sums[first:last, :SIZE] += np.add.reduceat(own, begins, axis=0)
            sums[first:last, SIZE:2 * SIZE] += np.add.reduceat(own * own, begins, axis=0)
            for column in range(2 * SIZE, POOLED):
                sums[first:last, column] += np.add.reduceat(alike, begins)
                alike = (alike * alike) ** 2
        means = sums / np.maximum(np.diff([*starts, len(words)]) - REACH, 1)[:, None]
        means[:, SIZE:2 * SIZE] = np.sqrt(np.maximum(means[:, SIZE:2 * SIZE] - means[:, :SIZE] ** 2, 0))
        rows.append(means)
    return np.concatenate(rows) if rows else np.zeros((0, POOLED))


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the output before it becomes a probability."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def outputs(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.outputs(x) / self.temperature, -40, 40)))


def train(x: np.ndarray, y: np.ndarray, weight: np.ndarray, hidden: int = 32, rounds: int = 30, batch: int = 256,
          rate: float = 0.005, decay: float = 1e-3, seed: int = 5) -> Network:
    """Fit the network to labels 0 and 1 by Adam on the weighted logistic loss."""
    random = np.random.default_rng(seed)
    net = Network(x.mean(0), x.std(0) + 1e-6, [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                                               random.normal(0, hidden ** -0.5, hidden), np.zeros(1)])
    moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in net.layers], 0
    for _ in range(rounds):
        for rows in np.array_split(random.permutation(len(x)), -(-len(x) // batch)):
            inputs = (x[rows] - net.mean) / net.scale
            w1, b1, w2, b2 = net.layers
            inner = np.tanh(inputs @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2[0], -40, 40))) - y[rows]) * weight[rows] / len(rows)
            back = np.outer(error, w2) * (1 - inner ** 2)
            step += 1
            for i, slope in enumerate([inputs.T @ back + decay * w1, back.sum(0), inner.T @ error + decay * w2,
                                       error.sum(keepdims=True)]):
                first, second = moments[i]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                net.layers[i] = net.layers[i] - rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return net


def best_temperature(outputs: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """The temperature under which the labels are most likely."""
    def loss(t: float) -> float:
        return float((weight * np.logaddexp(0, np.where(y == 1, -outputs, outputs) / t)).sum())
    return min(np.geomspace(0.25, 16, 61), key=loss)


@dataclass
class QualityModel:
    """Word vectors and network; without a network every text scores ``base``."""

    vectors: np.ndarray
    network: Network | None
    base: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.base)
        return self.network.probabilities(pooled(texts, self.vectors))


def learn_quality(texts: DataFrame, labels: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", learns: Column | None = None, texts_per_label: int = 5000) -> QualityModel:
    """Learn word vectors from all texts, and the network from about ``texts_per_label`` texts of either label.

    Only texts for which ``learns`` holds (default: all) lend their labels. A
    key labelled more than once counts as bad (0) if any label says so; null
    keys and labels are left out. Where one label is missing there is nothing to
    tell apart: every text gets the share of good texts, (good + 1) / (all + 2).
    """
    marks = (labels.select(F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("good"))
             .where("key IS NOT NULL AND good IN (0, 1)").groupBy("key").agg(F.min("good").alias("good")))
    usable = texts.where(F.lit(True) if learns is None else learns)
    labelled = stored(usable.select(F.col(key_col).alias("key")).join(marks, "key"), "labelled-keys")
    sizes = dict(labelled.groupBy("good").count().collect())  # two labels
    base = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
    if len(sizes) < 2:
        return QualityModel(np.zeros((0, SIZE)), None, base)

    vectors = learn_word_vectors(texts, text_col)
    share = F.xxhash64(F.col("key").cast("string")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    # about 2 * texts_per_label small rows
    chosen = labelled.where(share < F.when(F.col("good") == 1, texts_per_label / sizes[1]).otherwise(texts_per_label / sizes[0]))
    sample = usable.select(F.col(key_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(chosen.distinct()), "key")

    @F.pandas_udf("array<double>")
    def pool(part: pd.Series) -> pd.Series:
        return pd.Series(list(pooled(part, vectors)))

    rows = sample.select("key", "good", pool("text").alias("x")).toPandas().sort_values("key", kind="stable")
    x, y = np.array(rows["x"].to_list()).reshape(-1, POOLED), rows["good"].to_numpy(float)
    if not 0 < y.sum() < len(y):
        return QualityModel(vectors, None, base)
    # each label weighs as much as it does among all labelled texts
    weight = np.where(y == 1, sizes[1] / y.sum(), sizes[0] / (len(y) - y.sum()))
    weight /= weight.mean()
    aside = np.arange(len(y)) % 5 == 0
    network = train(x[~aside], y[~aside], weight[~aside]) if len(y) >= 50 else train(x, y, weight)
    if len(y) >= 50:
        network.temperature = best_temperature(network.outputs(x[aside]), y[aside], weight[aside])
    return QualityModel(vectors, network, base)


def quality(text: Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a text is good. A null text scores like an empty one."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))
    return scored(text)
