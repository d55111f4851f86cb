"""The quality network learns made-up kinds of bad text and scores texts it has not seen."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparesight.llm import quality_network as qn

TEXTS = "doc_id long, text string, good int, quality string"
LABELS = "doc_id long, quality int, text string"


@pytest.fixture(scope="module")
def corpus():
    """Made up for the test: sentences are good; texts of repeated words and of words with symbols are bad."""
    choose = random.Random(8)
    words = ["".join(choose.choices("abdeghiklmnorstu", k=choose.randint(2, 7))) for _ in range(300)]
    made = []
    for i in range(600):
        text = choose.choices(words, [1 / (j + 1) for j in range(300)], k=choose.randint(20, 120))
        kind = i % 4
        if kind == 0:
            text = [w for w in text[:8] for _ in range(12)]
        elif kind == 1:
            text = [w + choose.choice(["***", "$$$", "###"]) for w in text]
        made.append((i, " ".join(text), int(kind > 1)))
    return made


def test_held_out_texts_are_told_apart(spark, corpus):
    texts = spark.createDataFrame([(i, t, 9, "x") for i, t, _ in corpus] + [(1000, None, 9, "x"), (1001, "", 9, "x")], TEXTS)
    labels = spark.createDataFrame([(i, good, "y") for i, _, good in corpus] + [(None, 1, "y"), (3, None, "y"), (5000, 0, "y")], LABELS)
    model = qn.learn_quality(texts, labels, learns=F.col("doc_id") % 5 != 0)
    scores = dict(texts.select("doc_id", qn.quality(F.col("text"), model)).collect())
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001]
    right = [(scores[i] >= 0.5) == bool(good) for i, _, good in corpus if i % 5 == 0]
    assert sum(right) >= 0.97 * len(right)


def test_held_out_labels_change_nothing(spark, corpus):
    texts = spark.createDataFrame([(i, t, 9, "x") for i, t, _ in corpus[:200]], TEXTS)
    right = spark.createDataFrame([(i, good, "") for i, _, good in corpus[:200]], LABELS)
    wrong = right.withColumn("quality", F.when(F.col("doc_id") % 5 == 0, 1 - F.col("quality")).otherwise(F.col("quality")))
    a, b = (qn.learn_quality(texts, labels, learns=F.col("doc_id") % 5 != 0) for labels in (right, wrong))
    assert a.base == b.base
    sample = pd.Series([t for _, t, _ in corpus[200:220]])
    assert np.allclose(a.scores(sample), b.scores(sample))


def test_without_two_labels_every_text_scores_the_share_of_good_ones(spark, corpus):
    texts = spark.createDataFrame([(i, t, 9, "x") for i, t, _ in corpus[:8]], TEXTS)
    labels = spark.createDataFrame([(i, 1, "") for i in range(8)], LABELS)
    for own, score in ((labels, 9 / 10), (labels.where("false"), 1 / 2)):
        model = qn.learn_quality(texts, own)
        assert {r[0] for r in texts.select(qn.quality(F.col("text"), model)).collect()} == {score}
    assert texts.where("false").select(qn.quality(F.col("text"), model)).count() == 0


def test_company_and_pooling_equal_plain_sums():
    texts = pd.Series(["a b c a", None, "b " * 12, "x!! y", " ".join(f"w{i % 50}" for i in range(25_000))])
    index = qn.index_vectors().astype(int)

    def slots_of(text):
        return [int(next(qn.in_chunks(pd.Series([w])))[0][0]) for w in re.findall(r"\w+|[^\w\s]+", text or "")]

    expected = np.zeros((qn.SLOTS, qn.SIZE), np.int64)
    for text in texts[:4]:
        words = slots_of(text)
        for i, w in enumerate(words):
            for j in (i - 2, i - 1, i + 1, i + 2):
                if 0 <= j < len(words):
                    expected[w] += index[words[j]]
    sums = np.zeros_like(expected)
    for words, _ in qn.in_chunks(texts[:4]):
        qn.add_company(sums, words, qn.index_vectors())
    assert (sums == expected).all()

    vectors = np.random.default_rng(1).normal(size=(qn.SLOTS, qn.SIZE)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[0] = 0
    for text, row in zip(texts, qn.pooled(texts, vectors)):
        own = vectors[slots_of(text)].astype(float)
        if len(own):
            alike = (own[:-1] * own[1:]).sum(axis=1)
            assert np.allclose(row, [*own.mean(0), *own.std(0), *(sum(alike ** p) / len(own) for p in (1, 4, 16))], atol=1e-3)
        else:
            assert not row.any()
