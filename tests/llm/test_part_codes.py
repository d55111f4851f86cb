"""Part codes against a plain calculation in whole numbers."""

import hashlib
import math
import random

import numpy as np

from sparesight.llm import part_codes

VECTORS = "vec_id long, embedding array<float>, label int, id string, error int"


def plain(rows, parts=4, entries=256, rounds=4):
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for _, v, _ in kept] for p in range(parts)]
    books = [[*own[:entries]] for own in cut]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            held = {}
            for part in cut[p]:
                held.setdefault(nearest(part, books[p])[1], []).append(part)
            books[p] = [tuple(sum(c) // len(held[k]) for c in zip(*held[k])) if k in held else e
                        for k, e in enumerate(books[p])]
    found = [[nearest(cut[p][r], books[p]) for p in range(parts)] for r in range(len(kept))]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {}
    for (_, _, label), e in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + e
    text = ",".join(str(x) for book in books for e in book for x in e)
    return [(i, label, [k for _, k in f], e, by_label[label], hashlib.sha256(text.encode()).hexdigest())
            for (i, _, label), f, e in zip(kept, found, errors)]


def test_codes_equal_plain_calculation(spark):
    choose = random.Random(9)
    base = [[float(np.float32(choose.gauss(0, 1))) for _ in range(8)] for _ in range(330)]
    # made up for the test: copies, shared parts, negative and zero vectors, and rows that must be left out
    base += [base[3]] * 40 + [base[5][:4] + base[6][4:]] * 3 + [[0.0] * 8, [-0.25] * 8]
    rows = [(2 ** 55 + 3 * i, v, choose.choice([None, 1, 2, 2, 2])) for i, v in enumerate(base)]
    odd = [(1, None, 1), (2, [None] * 8, 1), (3, [float("nan")] + [1.0] * 7, 1), (4, [float("inf")] + [1.0] * 7, 2)]
    table = spark.createDataFrame([(i, v, label, "x", 5) for i, v, label in rows + odd], VECTORS).repartition(4)
    found = part_codes.part_codes(table, entries=20)
    columns = ["id", "label", "codes", "error", "label_error", "codebooks_sha256"]
    assert found.columns == columns
    assert [tuple(r) for r in found.orderBy("id").collect()] == plain(rows, entries=20)


def test_fewer_vectors_than_entries_and_other_lengths(spark):
    rows = [(5, [1.0, 2.0, 3.0, 4.0], 1), (6, [1.0, 2.0, 3.0, 4.5], None), (9, [1.0] * 8, 1), (10, [], 1)]
    table = spark.createDataFrame([(i, v, label, "", 0) for i, v, label in rows], VECTORS)
    assert [tuple(r) for r in part_codes.part_codes(table).orderBy("id").collect()] == plain(rows[:2])
    empty = part_codes.part_codes(table.where("false"))
    assert empty.count() == 0 and empty.columns[-2:] == ["label_error", "codebooks_sha256"]


def test_trie_finds_the_first_of_equally_near_entries():
    choose = np.random.default_rng(2)
    for largest in (3, 2 ** 27):  # the larger numbers exceed what floating point holds
        parts = choose.integers(-largest, largest, (400, 5))
        parts = np.vstack([parts, parts[:50]])
        parts = parts[np.lexsort(parts.T[::-1])]
        entries = np.vstack([parts[::40], parts[::40]])
        codes, errors = part_codes.nearest_entries(parts, entries)
        distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert (codes == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()
