"""Corpus operators on small made-up texts, against plain versions, with nulls, blanks, copies and empty tables."""

import base64
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sparesight.llm import (byte_pairs, language_id, nearest, packing, paragraphs, quality, simhash, storage,
                            suffix_tree, toxicity, web_archive)

DOCS = "doc_id long, text string, lang string, id long, name string"
RANDOM = random.Random(5)


def sentence(words, letters="abcdefgh"):
    return " ".join("".join(RANDOM.choices(letters, k=RANDOM.randint(2, 7))) for _ in range(words))


def table(spark, texts, lang="en"):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, 7, None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd():
    base = sentence(300)
    return [None, "", " \n\t ", "one", base, base, base.replace("a", "a", 1) + " tail", base + " other tail",
            sentence(20000), sentence(60), "Ünïcode 中文 😀 \x00 x"]


def test_simhash_groups_match_all_pairs(spark, odd):
    rows = {r.id: r for r in simhash.near_duplicate_groups(table(spark, odd)).collect()}
    bits = {i: r.bits & (2 ** 64 - 1) for i, r in rows.items()}
    assert bits[0] == bits[1] == bits[2] == 0
    group = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.group for i, r in rows.items()} == group
    assert simhash.near_duplicate_groups(table(spark, [])).count() == 0


def test_texts_without_id_link_their_neighbours(spark, monkeypatch):
    # made-up fingerprints: each differs from the next by three bits, and the last is far from all
    monkeypatch.setattr(simhash, "fingerprint", lambda text, shingle_words: text.cast("long"))
    rows = [(4, "0"), (None, "7"), (9, "63"), (None, "123456789012345")]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r.bits, r.group) for r in found} == {(4, 0, 4), (None, 7, 4), (9, 63, 4), (None, 123456789012345, None)}


def test_close_fingerprints_finds_every_pair(spark):
    points = [RANDOM.getrandbits(64) for _ in range(60)]
    for p in points[:40]:
        for flips in range(1, 5):
            points.append(p ^ sum(1 << b for b in RANDOM.sample(range(64), flips)))
    df = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(points)], "id long, bits long")
    got = {frozenset((r.a, r.b)) for r in simhash.close_fingerprints(df, 3).collect()}
    assert got == {frozenset((i, j)) for i in range(len(points)) for j in range(i)
                   if (points[i] ^ points[j]).bit_count() <= 3}


def test_encoding_equals_tiktoken_and_decodes(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = table(spark, odd).select("text", byte_pairs.encoded(F.col("text"), path).alias("ids"))
    for r in ids.select("*", byte_pairs.decoded(F.col("ids"), path).alias("back")).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_packing_fills_sequences_without_gaps(spark, odd):
    rows = packing.packed(table(spark, odd), os.environ["TOKENIZER_DIR"], capacity=64).collect()
    places, starts = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        starts[r.id].append((r.start, r.length))
    for held in [*places.values(), *starts.values()]:
        held.sort()
        assert [a for a, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
    assert max(sum(n for _, n in held) for held in places.values()) <= 64
    assert next(r for r in rows if r.id == 0).ids_crc32 == zlib.crc32(bytes(4))
    assert len(places) <= 1.1 * sum(r.length for r in rows) / 64 + 1
    assert packing.packed(table(spark, []), os.environ["TOKENIZER_DIR"]).count() == 0


def test_repeated_passages_are_found_and_cut(spark):
    shared, short = sentence(60), sentence(10)
    near = " ".join(shared.split()[:-1] + ["changed"])
    texts = [f"{sentence(30)}\n{shared}", f"{short}\n{sentence(40)}\n{near}", f"{short}\n{sentence(30)}", shared, None, ""]
    docs = table(spark, texts)
    found = {(r.id, r.paragraph): r for r in paragraphs.repeated_paragraphs(docs).collect()}
    assert set(found) == {(0, 1), (1, 2), (3, 0)}
    assert {k for k, r in found.items() if r.removed} == {(1, 2), (3, 0)}
    assert {(r.first_id, r.first_paragraph) for r in found.values()} == {(0, 1)}
    left = {r.doc_id: r.text for r in paragraphs.without_repeated(docs.coalesce(1)).collect()}
    assert left == {0: texts[0], 1: texts[1].rsplit("\n", 1)[0], 2: texts[2], 4: None, 5: ""}
    assert paragraphs.repeated_paragraphs(table(spark, [])).count() == 0


def test_passages_inside_longer_lines_are_cut(spark):
    passage = " ".join(f"{sentence(n)}." for n in (17, 21, 16))
    around = [f"{sentence(30)}. {passage} {sentence(25)}", f"{sentence(3)} | {sentence(2)} | {passage} | {sentence(1)}\n{sentence(9)}"]
    docs = table(spark, around)
    found = {(r.id, r.paragraph): (r.n_words, r.first_id, r.removed) for r in paragraphs.repeated_paragraphs(docs).collect()}
    assert found == {(0, 0): (54, 0, False), (1, 0): (54, 0, True)}
    left = {r.doc_id: r.text for r in paragraphs.without_repeated(docs.coalesce(1)).collect()}
    assert left == {0: around[0], 1: around[1].replace(f"{passage} ", "")}


def test_passages_are_cut_where_they_begin_and_end(spark):
    # made-up passages of 52 to 90 words without full stops, in the middle of other sentences and across lines
    passages = [sentence(52), sentence(90), f"{sentence(30)}\n\n{sentence(25)}"]
    texts = [f"{sentence(9 + i)} {part} {sentence(31 - i)}" for part in passages for i in range(3)]
    docs = table(spark, texts)
    left = {r.doc_id: r.text for r in paragraphs.without_repeated(docs.coalesce(1)).collect()}
    for i, text in enumerate(texts):
        assert left[i].split() == (text if i % 3 == 0 else text.replace(passages[i // 3], "")).split()
    found = {(r.id, r.paragraph): (r.n_words, r.first_id, r.first_paragraph, r.removed)
             for r in paragraphs.repeated_paragraphs(docs).collect()}
    whole = {(i, 0): (n, i // 3 * 3, 0, i % 3 > 0) for i, n in enumerate([52] * 3 + [90] * 3 + [30] * 3)}
    assert found == whole | {(i, 2): (25, 6, 2, i > 6) for i in (6, 7, 8)}


def test_short_lines_belong_to_passages(spark):
    verse, mixed = ("\n".join(sentence(n) for n in sizes) for sizes in ([5] * 12, [21, 26, 5]))
    texts = [f"{sentence(20)}\n{part}\n{sentence(20 + i)}" for part in (verse, mixed) for i in range(2)]
    left = {r.doc_id: r.text for r in paragraphs.without_repeated(table(spark, texts).coalesce(1)).collect()}
    assert left == {0: texts[0], 1: texts[1].replace(f"{verse}\n", ""), 2: texts[2], 3: texts[3].replace(f"{mixed}\n", "")}


def test_similar_within_links_all_that_plain_pairs_connect():
    sets = [(i, np.array(sorted(RANDOM.sample(range(12), 9)), np.uint32).tobytes()) for i in range(40)]
    links = [*paragraphs.similar_within(sets, 0.8)]
    assert len(links) <= 39
    for a, b in links:
        x, y = (set(np.frombuffer(sets[i][1], np.uint32).tolist()) for i in (a, b))
        assert len(x & y) / len(x | y) >= 0.8


def test_crowded_buckets_lose_no_link(spark):
    # made-up near copies of two passages, a chain between them, and texts that only share a bucket
    def piece(name, shingles):
        return name, [1, name % 2], np.array(sorted(shingles), np.uint32).tobytes()
    chain = [set(range(i, i + 30)) for i in range(0, 60, 2)]
    sets = [*chain, *[set(range(200, 240)) ^ {200 + i, 300 + i} for i in range(25)],
            *[set(RANDOM.sample(range(1000, 9000), 20)) for _ in range(20)]]
    df = spark.createDataFrame([piece(i, s) for i, s in enumerate(sets)], "name long, bands array<long>, shingles binary")

    def groups(links):
        group = [*range(len(sets))]
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i, g in enumerate(group) if g == k) for k in group}

    plain = groups((i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
                   if len(a & b) >= 0.8 * len(a | b))
    assert len(plain) == 22
    for block_rows in (7, 1000):
        found = paragraphs.similar_paragraphs(df, 0.8, block_rows).collect()
        assert groups((r.a, r.b) for r in found) == plain


def test_quality_measures_match_plain_counts(spark, odd):
    text = "a b c d e a b c d e x\nsame line\nsame line\n\n#$ y"
    assert quality.measures(text) == (17, 30, 2, 1, 10)
    verdict = quality.judged(F.col("text"), quality.learn_standards(table(spark, odd)))
    rows = table(spark, [*odd, text]).select(verdict.alias("v")).select("v.*").collect()
    assert [r.kept for r in rows[:4]] == [False] * 4 and rows[4].kept and rows[-1].base_failed
    none = quality.learn_standards(table(spark, odd, lang=None))
    assert table(spark, odd[4:5]).select(quality.judged(F.col("text"), none)["kept"]).first()[0]


def test_languages_by_their_letters(spark, odd):
    texts = [(i, sentence(40, "abcdefg" if i % 2 else "mnopqrs"), "one" if i % 2 else "two", 0, "") for i in range(80)]
    docs = spark.createDataFrame(texts, DOCS)
    model = language_id.learn_prototypes(docs.where("doc_id < 40"))
    found = docs.where("doc_id >= 40").select("lang", language_id.identify(F.col("text"), model).alias("f")).collect()
    assert all(r.lang == r.f.lang and 0 < r.f.score <= 1 for r in found)
    blank = table(spark, odd[:3] + ["12 3"]).select(language_id.identify(F.col("text"), model).alias("f")).collect()
    assert {tuple(r.f) for r in blank} == {("und", 0.0)}


def test_toxic_stems_are_learned(spark, odd):
    # made-up texts; "zzq" stands for an insult's stem
    texts = [sentence(50) + (f" zzq{sentence(1)} " + sentence(9) if i % 3 == 0 else "") for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(100)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = table(spark, texts)
    model = toxicity.learn_toxicity(docs.where("doc_id < 100"), labels)
    scores = docs.where("doc_id >= 100").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= 0.3) == (r.doc_id % 3 == 0) for r in scores)
    blank = table(spark, odd[:3]).select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert len({r.s for r in blank}) == 1 and blank[0].s < 0.3


def test_suffix_tree_scores_whole_texts(spark, odd):
    docs = table(spark, [*odd, "one new"]).withColumn("learns", F.col("doc_id") < len(odd))
    rows = {r.id: r for r in suffix_tree.score_texts(docs).collect()}
    words = [[*(t or "").encode().lower().split(), b""] for t in [*odd, "one new"]]
    counts = defaultdict(int)
    for text in words[:-1]:
        for w in text:
            counts[w] += 1
    total = sum(counts.values())
    for i, text in enumerate(words):
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in text)
        assert rows[i].n_tokens == len(text) and rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    assert rows[len(odd)].n_known == 2 and rows[0].train_tokens == total
    assert suffix_tree.score_texts(docs.limit(0)).count() == 0


def test_archives_return_every_page(spark, scratch):
    long = "é" * 600
    pages = spark.createDataFrame([(1, "http://a/\n", long), (5, None, long), (3, "http://c/", long), (4, "u", "x"),
                                   (6, "u", "x"), (7, "u", None)], "page_id long, url string, html string")
    records = web_archive.read_records(web_archive.write_archives(pages, scratch), scratch).collect()
    got = {r.id: (r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload).decode()) for r in records}
    assert got == {1: ("revisit", 5, 1200, None), 5: ("response", None, 1200, long), 3: ("revisit", 5, 1200, None),
                   4: ("response", None, 1, "x"), 6: ("response", None, 1, "x"), 7: ("response", None, 0, b"")}


def test_nearest_vectors_match_all_pairs(spark):
    points = np.random.default_rng(3).normal(size=(400, 8)).astype("float32")
    points[50:90] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.id)
    hits = 0
    for q in range(0, 400, 20):
        products = points.astype(float) @ points[q].astype(float)
        order = [i for i in np.lexsort((np.arange(400), -products.round(9))) if i != q][:20]
        hits += len(set(order) & set(found[q]))
    assert set(found) == set(range(0, 400, 20)) and hits >= 0.9 * 400


def test_neighbours_are_found_among_many_lists(spark):
    points = np.random.default_rng(4).normal(size=(8000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(df, F.col("vec_id") % 40 == 0, list_rows=20).collect()
    products = points[::40] @ points.T
    products[np.arange(200), np.arange(0, 8000, 40)] = -1
    true = {(40 * q, int(i)) for q, row in enumerate(products) for i in np.argsort(-row)[:20]}
    assert len(found) == 4000 and len(true & {(r.query_id, r.id) for r in found}) >= 0.9 * 4000


def test_frequent_pairs_are_learned_however_long_the_other_texts_are(spark):
    # made-up texts: 150 pairs among 400,000 other words
    texts = [" ".join([sentence(4000), *["qalpha qbeta x"] * 2]) for _ in range(75)] + [sentence(20000) for _ in range(5)]
    docs = table(spark, [*texts, "qalpha qbeta", "qbeta qalpha"]).withColumn("learns", F.col("doc_id") < len(texts))
    score = {r.id: r.score for r in suffix_tree.score_texts(docs).collect()}
    assert score[len(texts)] > score[len(texts) + 1] + 1


def test_the_text_model_stores_word_pairs_once_for_many_texts(spark, monkeypatch):
    rows, write = [], storage._written

    def counted(df, *args):
        written = write(df, *args)
        rows.append(written.count())
        return written

    monkeypatch.setattr(storage, "_written", counted)
    docs = table(spark, [sentence(200)] * 300 + [sentence(50)]).withColumn("learns", F.col("doc_id") % 5 > 0)
    one, many = ({r.id: r.score for r in suffix_tree.score_texts(d).collect()} for d in (docs.coalesce(1), docs.repartition(6)))
    assert one == pytest.approx(many) and max(rows) < 10_000
