"""Operators on tables that are read in other pieces the second time, on large ids, selections and empty tables."""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparesight.llm import (byte_pairs, language_id, nearest, packing, paragraphs, quality, simhash, storage, toxicity,
                            web_archive)

DOCS = "doc_id long, text string"


@pytest.fixture()
def copies(spark, scratch):
    """Made-up documents, three copies of each, stored in several files."""
    choose = random.Random(2)
    texts = [" ".join("".join(choose.choices("abcdefghij", k=6)) for _ in range(70)) for _ in range(300)]
    rows = [(i, texts[i % 300]) for i in range(900)]
    choose.shuffle(rows)
    spark.createDataFrame(rows, DOCS).repartition(7).write.parquet(f"{scratch}/docs")
    return spark.read.parquet(f"{scratch}/docs"), texts


@pytest.mark.parametrize("remove", [simhash.one_of_each_group, paragraphs.without_repeated])
def test_one_copy_stays_although_the_files_are_split_differently_later(spark, copies, remove):
    docs, texts = copies
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    try:
        kept = remove(docs)
        for n in names:  # as if the cluster had grown between two reads
            spark.conf.set(n, "20000")
        assert sorted(r.text for r in kept.collect()) == sorted(texts)
    finally:
        for n, value in zip(names, before):
            spark.conf.set(n, value)


def test_archives_keep_large_ids_and_return_a_selection(spark, scratch):
    top, long = 2 ** 60, "x" * 2000
    rows = [(top + i, f"http://p/{i}", long if i % 3 == 0 else f"page {i}") for i in range(1, 40)] + [(None, None, long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = web_archive.write_archives(pages, scratch)
    found = {r.id: r for r in web_archive.read_records(index, scratch).collect()}
    assert set(found) == {r[0] for r in rows}
    assert {i for i, r in found.items() if r.record_type == "revisit"} == {top + i for i in range(3, 39, 3)}
    assert {r.refers_to for r in found.values() if r.record_type == "revisit"} == {top + 39}
    chosen = web_archive.read_records(index.where(F.col("url").isin("http://p/4", "http://p/38")), scratch).collect()
    assert {(r.id, bytes(r.payload)) for r in chosen} == {(top + 4, b"page 4"), (top + 38, b"page 38")}


def test_neighbours_when_most_lists_get_no_query(spark):
    points = np.random.default_rng(5).normal(size=(3000, 16)) + np.repeat(np.eye(16)[:10] * 50, 300, axis=0)
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(df, F.col("vec_id") == 7, list_rows=30).collect()
    products = points @ points[7]
    products[7] = -np.inf
    assert {r.id for r in found} == set(np.argsort(-products)[:20].tolist())


def test_neighbours_do_not_depend_on_regions(spark):
    points = np.random.default_rng(7).normal(size=(2000, 8))
    points[300:340] = points[20]
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    whole, cut = ({(r.query_id, r.rank, r.id) for r in nearest.nearest_neighbours(df, F.col("vec_id") % 20 == 0, **limits).collect()}
                  for limits in ({}, {"region_values": 8 * 30, "region_queries": 7}))
    assert len(whole) == 2000 and whole == cut


def test_memory_does_not_grow_with_the_queries_of_a_region():
    random_points = np.random.default_rng(8)

    def rows(asks, n):
        vectors = [*random_points.normal(size=(n, 4)).astype("float32")]
        return pd.DataFrame({"region": 1, "part": 0, "asks": asks, "list": 5, "ids": [np.array([i]) for i in range(n)],
                             "vector": vectors, "lists": [np.array([5])] * n, "least": -np.inf})
    frames = [rows(False, 5000), rows(True, 20_000)]
    tracemalloc.start()
    try:
        found = sum(frame["query_id"].nunique() for frame in nearest._compared(iter(frames), 3))
        assert found == 20_000 and tracemalloc.get_traced_memory()[1] < 100e6  # all products together take 800 MB
    finally:
        tracemalloc.stop()


def test_centroid_walk_finds_what_comparing_all_finds():
    random_points = np.random.default_rng(6)
    centroids, points = random_points.normal(size=(900, 4)), random_points.normal(size=(50, 4))
    graph, sizes = nearest.CentroidGraph.build(centroids), random_points.integers(1, 30, 900)
    found = graph.within(points, sizes, 60, 1.3)
    right = 0
    for point, lists in zip(points, found):
        gaps = np.sqrt(((centroids - point) ** 2).sum(1))
        order = np.argsort(gaps)
        reach = gaps[order][np.searchsorted(np.cumsum(sizes[order]), 60)]
        right += set(lists) == set(np.flatnonzero(gaps <= 1.3 * reach))
    assert right >= 45


def test_toxicity_ignores_labels_of_other_texts(spark):
    texts = spark.createDataFrame([(i, f"vile slur {i}" if i % 2 else f"kind words {i}") for i in range(60)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    others = labels.unionByName(spark.createDataFrame([(i, 1) for i in range(100, 5000)], labels.schema))
    a, b = (toxicity.learn_toxicity(texts, own, texts_per_label=20) for own in (labels, others))
    assert a == b
    # without labels no text is called toxic
    nothing = toxicity.learn_toxicity(texts, labels.where("false"))
    assert {r[0] for r in texts.select(toxicity.toxicity(F.col("text"), nothing) < 0.3).collect()} == {True}


def test_languages_are_learned_and_judged_by_all_texts(spark):
    choose = random.Random(12)
    texts = [" ".join("".join(choose.choices("abcdefgh"[:3 + i % 6], k=4)) for _ in range(6)) for i in range(3000)]
    docs = spark.createDataFrame([(i, t, "one") for i, t in enumerate(texts)], f"{DOCS}, lang string")
    prototypes = language_id.learn_prototypes(docs)
    counts = Counter()
    for text in texts:
        counts.update(dict(zip(*(x.tolist() for x in language_id.trigram_counts(text)))))
    plain = np.array([*counts.values()]) @ language_id.trigram_vectors(np.array([*counts])).astype(float)
    assert np.allclose(prototypes["one"], plain / np.linalg.norm(plain), rtol=0, atol=1e-12)
    scores = sorted(score for _, score in language_id.Classifier(prototypes).predict(texts))
    assert language_id.least_score(docs, prototypes, least_chars=20) == pytest.approx(0.75 * scores[29], abs=1e-6)


def test_empty_tables_give_empty_results(spark, scratch):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert docs.select(byte_pairs.encoded(F.col("text"), f"{folder}/byte_bpe_50k.tiktoken")).count() == 0
    assert packing.packed(docs, folder).count() == 0
    assert docs.select(quality.judged(F.col("text"), quality.learn_standards(docs))).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.read_records(web_archive.write_archives(pages, scratch), scratch).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).count() == 0
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity(F.col("text"), model)).count() == 0


def test_an_edited_sentence_does_not_save_a_passage(spark):
    choose = random.Random(4)

    def words(n):
        return " ".join("".join(choose.choices("abcdefghij", k=5)) for _ in range(n))
    before, edited, after = (f"{words(n)}." for n in (30, 12, 30))
    texts = [f"{words(40)}. {before} {edited} {after} {words(60)}.", f"{words(90)}. {before} x{edited} {after} {words(50)}.",
             f"{words(40)}. {before} {words(60)}."]  # thirty words alone are no passage
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], DOCS)
    left = {r.doc_id: r.text for r in paragraphs.without_repeated(docs).collect()}
    assert left == {0: texts[0], 1: texts[1].replace(f"{before} x{edited} {after} ", ""), 2: texts[2]}


def test_short_equal_sentences_between_edited_ones_are_found(spark):
    # made-up texts: after a long equal stretch, only every second sentence of nine words is the same
    choose = random.Random(6)

    def words(n):
        return " ".join("".join(choose.choices("abcdefghij", k=5)) for _ in range(n)) + "."
    same = [words(60), *(words(9) for _ in range(12))]
    texts = [" ".join(f"{part} {words(10)}" for part in same) for _ in range(2)]
    docs = spark.createDataFrame([*enumerate(texts)], DOCS)
    left = {r.doc_id: r.text for r in paragraphs.without_repeated(docs).collect()}
    assert left[0] == texts[0] and not any(part in left[1] for part in same)


def test_finer_cells_find_the_same_fingerprints(spark):
    choose = random.Random(8)
    bits = [choose.getrandbits(64) for _ in range(300)]
    for n in range(200):  # neighbours at one to five bits
        bits.append(bits[n] ^ sum(1 << at for at in choose.sample(range(64), 1 + n % 5)))
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    near = {(i, j) for j, b in enumerate(bits) for i, a in enumerate(bits[:j]) if (a ^ b).bit_count() <= 3}
    points = spark.createDataFrame([*enumerate(signed)], "id long, bits long")
    for shared in (3, 4, 7):
        assert {tuple(sorted(r)) for r in simhash.close_fingerprints(points, 3, shared).collect()} == near
    assert simhash.shared_bands(0, 3) == simhash.shared_bands(10 ** 5, 3) == 3
    assert simhash.shared_bands(10 ** 8, 3) < simhash.shared_bands(10 ** 10, 3)


def test_every_telling_ngram_is_a_feature(spark):
    # made-up stems, each in twenty of the toxic or of the other texts
    choose = random.Random(9)
    stems = ["".join(choose.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(1200)]
    texts = [(i, " ".join(stems[k] for k in range(i % 2, 1200, 2) if (k // 2 + i // 2) % 5 == 0), i % 2) for i in range(200)]
    sample = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    found = toxicity.ngram_ratios(sample.select("text", "toxic"), least_texts=4, least_evidence=6.0)
    assert all(stem in found for stem in stems)
    assert all((found[stem] > 0) == (k % 2 == 1) for k, stem in enumerate(stems) if stems.count(stem) == 1)


def test_shuffles_leave_the_disk_when_their_result_is_stored(spark):
    def shuffles():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in str(files.mkString(" ")).split() if "shuffle_" in name}

    before = shuffles()
    counts = storage.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count(), "counts")
    assert not shuffles() - before and counts.count() == 7
