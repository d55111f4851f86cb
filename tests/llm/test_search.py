"""Ranked search against a plain scoring of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from sparesight.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item long, id string"
ITEMS = "item_id long, text string, term string"


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, most=10):
    counts = {i: Counter(terms(t)) for i, t in docs}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(x > 0 for x in lengths.values()), sum(lengths.values())
    held = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            score = 0
            for t in set(terms(text)) & c.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                size = 100 - 90 + (90 * lengths[doc] * n) // total
                score += weight * ((1000000000 * c[t]) // (1000 * c[t] + 8 * size))
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    choose = random.Random(3)
    words = ["the", "of", "and"] + [f"w{i}" for i in range(400)]
    shares = [300, 200, 100] + [100 / (i + 1) for i in range(400)]
    made = [" ".join(choose.choices(words, shares, k=choose.randint(1, 60))) for _ in range(1500)]
    # made up for the test: no terms, one very long text, copies, and terms that only letters outside ASCII tell apart
    return made + [None, "", " .,;\t\n", "w1 " * 30000 + "w399", *["w7 w8 the"] * 40, "Été ÉTÉ été w_1 don't 中文 a1-b2\x7fc", "É" * 5]


def rows_of(found):
    return sorted(tuple(r) for r in found.select("item", "rank", "id", "score").collect())


def test_best_documents_equal_plain_scoring(spark, texts):
    docs = [(i * 7 + 2 ** 60, t) for i, t in enumerate(texts)]
    items = [(0, "The w7 of W8, w8"), (1, "w399 w398 w397"), (2, "été don 中文"), (3, None), (4, "unknown words"), (5, "the of and"),
             (6, " ".join(f"w{i}" for i in range(0, 400, 3))), (2 ** 60 + 1, "w1")]
    table = spark.createDataFrame([(i, t, 3, "x") for i, t in docs], DOCS)
    wanted = spark.createDataFrame([(i, t, "y") for i, t in items], ITEMS)
    expected = plain(docs, items)
    assert rows_of(search.ranked_documents(table.repartition(5), wanted)) == expected
    # small blocks of items and of postings change nothing
    assert rows_of(search.ranked_documents(table.repartition(3), wanted, block_terms=60, block_postings=3000)) == expected


def test_short_and_long_lists_give_the_same_answers():
    import numpy as np
    choose = np.random.default_rng(4)
    ids = choose.permutation(9000)
    lists = [search.Postings(np.sort(choose.choice(9000, n, replace=False)), choose.integers(1, 50 * 9000 // n, n))
             for n in (3, 40, 500, 4000, 8000, 9000)]
    sums = np.zeros(9000, np.int64)
    for x in lists:
        sums[x.places] += x.scores
    order = np.lexsort((ids, -sums))[:10]
    for short in (0, 50, 5000, 9000):
        best = search.Best(10)
        search.search(lists, ids, best, short, step=256)
        assert best.ids.tolist() == ids[order].tolist() and best.scores.tolist() == sums[order].tolist()


def test_empty_tables_and_missing_ids_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 0, ""), (None, "a", 0, "")], DOCS)
    items = spark.createDataFrame([(1, "a", ""), (None, "b", ""), (1, "b", "")], ITEMS)
    assert search.ranked_documents(docs.where("false"), items).count() == 0
    assert search.ranked_documents(docs, items.where("false")).count() == 0
    # two rows with one id are one item with the terms of both
    assert rows_of(search.ranked_documents(docs, items)) == plain([(1, "a b")], [(1, "a b")])
