"""Toxic texts by a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A feature is the presence of an n-gram of three to five characters in the
lower-cased text, blanks collapsed and one put at either end, so that n-grams
also mark where words begin and end. Its value is the log ratio of how often
the n-gram occurs in toxic and in other training texts. Every n-gram whose
counts in the two kinds of texts differ by more than chance explains is a
feature, whether it speaks for toxicity or against it. Logistic regression
weighs those values.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparesight.llm.sampling import sample_per_label
from sparesight.llm.storage import stored

LENGTHS = (3, 4, 5)


def prepared(text: str | None) -> str:
    return f" {' '.join((text or '').lower().split())} "


@dataclass
class ToxicityModel:
    """N-grams with their weights, and the bias."""

    weights: dict[str, float]
    bias: float


def _finder(ngrams: list[str]) -> ahocorasick.Automaton | None:
    if not ngrams:
        return None
    finder = ahocorasick.Automaton()
    for i, ngram in enumerate(ngrams):
        finder.add_word(ngram, i)
    finder.make_automaton()
    return finder


def _present(finder: ahocorasick.Automaton | None, text: str | None) -> set[int]:
    return {i for _, i in finder.iter(prepared(text))} if finder else set()


def ngram_ratios(sample: DataFrame, least_texts: int, least_evidence: float) -> dict[str, float]:
    """The n-grams that tell toxic from other texts, with their log-count ratios.

    These are all that ``least_texts`` or more texts have and whose counts are
    ``exp(least_evidence)`` times likelier at their own share of toxic texts
    than at that of the sample. Their number is bounded by the sample.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                seen = {0: Counter(), 1: Counter()}
                for text, toxic in frame.iloc[start:start + 500].itertuples(index=False):
                    t = prepared(text)
                    seen[toxic].update({t[i:i + n] for n in LENGTHS for i in range(len(t) - n + 1)})
                yield pd.DataFrame([(g, n, seen[0][g]) for g, n in seen[1].items()] +
                                   [(g, 0, n) for g, n in seen[0].items() if g not in seen[1]],
                                   columns=["ngram", "toxic", "other"])

    counts = (sample.select("text", "toxic").mapInPandas(count, "ngram string, toxic long, other long")
              .groupBy("ngram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .where(F.col("toxic") + F.col("other") >= least_texts))
    texts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    ratio = F.log((F.col("toxic") + 1) / (texts.get(1, 0) + 1)) - F.log((F.col("other") + 1) / (texts.get(0, 0) + 1))
    share = texts.get(1, 0) / max(sum(texts.values()), 1)
    evidence = sum(F.when(F.col(kind) > 0, F.col(kind) * F.log(F.col(kind) / ((F.col("toxic") + F.col("other")) * expected)))
                   .otherwise(0.0) for kind, expected in (("toxic", share), ("other", 1 - share)))
    telling = counts.withColumn("ratio", ratio).where(evidence >= least_evidence).select("ngram", "ratio").toPandas()
    return dict(sorted(zip(telling["ngram"], telling["ratio"])))


def _logistic(found: list[np.ndarray], values: np.ndarray, y: np.ndarray, decay: float, steps: int
              ) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the mean logistic loss with L2 decay, by accelerated descent.

    ``found`` has the numbers of each text's features and ``values`` the value of every feature.
    """
    text, feature = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
    x = values[feature]
    w, b = np.zeros(len(values)), np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6))
    rate = 4 / (np.bincount(text, x ** 2, len(y)).max() + 1 + 4 * decay)
    last_w, last_b = w, b
    for step in range(steps):
        pull = step / (step + 3)
        at_w, at_b = w + pull * (w - last_w), b + pull * (b - last_b)
        error = 1 / (1 + np.exp(-np.clip(np.bincount(text, x * at_w[feature], len(y)) + at_b, -40, 40))) - y
        last_w, last_b = w, b
        w = at_w - rate * (np.bincount(feature, x * error[text], len(values)) / len(y) + decay * at_w)
        b = at_b - rate * error.mean()
    return w, float(b)


def learn_toxicity(texts: DataFrame, labels: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", texts_per_label: int = 5000, least_texts: int = 4,
                   least_evidence: float = 6.0) -> ToxicityModel:
    """Fit the classifier on about ``texts_per_label`` texts of either label.

    A key labelled more than once counts as toxic if any label says so; keys
    and labels that are null are left out. Without toxic or without other
    texts the model is only a bias: the share of toxic texts, counting ten more texts of which one is toxic.
    """
    marks = (labels.select(F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("toxic"))
             .where("key IS NOT NULL AND toxic IN (0, 1)").groupBy("key").agg(F.max("toxic").alias("toxic")))
    # labels of other texts, such as those held out, don't count
    marks = stored(marks.join(texts.select(F.col(key_col).alias("key")), "key", "left_semi"), "toxicity-labels")
    chosen = sample_per_label(marks, "toxic", "key", texts_per_label)
    # two labels: at most about 2 * texts_per_label small rows are sent to every executor
    sample = stored(texts.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
                    .join(F.broadcast(chosen), "key").select("text", "toxic"), "toxicity-sample")
    ratios = ngram_ratios(sample, least_texts, least_evidence)
    ngrams = [*ratios]

    @F.pandas_udf("binary")
    def features(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = _finder(ngrams)
        for frame in frames:
            yield pd.Series([np.array(sorted(_present(finder, t)), np.int32).tobytes() for t in frame])

    rows = sample.select("toxic", features("text").alias("found")).collect()
    y = np.array([r.toxic for r in rows], float)
    if not rows or not ngrams:
        return ToxicityModel({}, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 9))))
    scale = np.array([*ratios.values()])
    w, b = _logistic([np.frombuffer(r.found, np.int32) for r in rows], scale, y, decay=1e-4, steps=300)
    return ToxicityModel(dict(zip(ngrams, (w * scale).tolist())), b)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that a text is toxic. A null text scores like an empty one."""
    @F.pandas_udf("double")
    def scored(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder, weights = _finder([*model.weights]), np.array([*model.weights.values()])
        for texts in frames:
            sums = [model.bias + float(weights[[*_present(finder, t)]].sum() if finder else 0) for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -40, 40))))
    return scored(text)
