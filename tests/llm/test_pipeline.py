"""The corpus pipeline on small made-up documents with nulls, copies, repeated rows and clashing column names."""

import random
from collections import defaultdict

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "id long, row string, doc string, found string, cut string")
RANDOM = random.Random(8)
WORDS = ["".join(RANDOM.choices("aeiourstlnm", k=RANDOM.randint(2, 8))) for _ in range(3000)]


def prose(words):
    return " ".join(RANDOM.choices(WORDS, k=words))


def written(spark, folder, texts):
    rows = [(i, t, lang, None, None if t is None else len(t), 7, "r", None, "f", None) for i, t, lang in texts]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    passage = prose(70)
    texts = [(i, prose(120), "one") for i in range(20)]
    copy, long = prose(200), prose(30_000)
    texts += [(20, copy, "one"), (21, copy, None), (21, copy, "one"), (None, prose(90), "one"), (23, None, None),
              (24, "", "one"), (25, "12 34 " * 30, "one"), (26, prose(3), "one"), (27, long, "one"),
              (28, f"{prose(80)}\n{passage}", "one"), (29, f"{passage}\n{prose(80)}", "one")]
    docs, kept = written(spark, scratch, texts), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        out.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = docs.collect()
    ids = {name: sorted((-1 if r.doc_id is None else r.doc_id) for r in rows) for name, rows in kept.items()}
    assert ids["languages"] == [-1, *range(21), 21, 21, 26, 27, 28, 29]
    assert ids["quality"] == [-1, *range(21), 21, 21, 27, 28, 29]
    last = kept["repeated-passages"]
    assert len(last) == 25 and sum(r.text == copy for r in last) == 1
    assert sum(passage in r.text for r in last) == 1 and any(r.text == long for r in last)
    assert all(r.n_chars == len(r.text) and (r.id, r.row, r.found) == (7, "r", "f") for r in last)

    sequences = defaultdict(int)
    for r in corpus_pipeline.run(spark, scratch).collect():
        sequences[r.sequence_id] += r.length
    assert sequences and max(sequences.values()) <= 2048


def test_empty_table_gives_no_sequences(spark, scratch):
    written(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_texts_in_an_unknown_language_are_rejected(spark, scratch):
    # made up for the test: two learned languages, and one without labels that shares some letters with them
    def texts(letters, n):
        choose = random.Random(letters)
        words = ["".join(choose.choices(letters, k=choose.randint(2, 7))) for _ in range(400)]
        return [" ".join(choose.choices(words, k=choose.randint(60, 200))) for _ in range(n)]
    rows = [(t, lang) for letters, lang in (("aeioustrnlm", "one"), ("aeoukvwzpgh", "two"), ("aeiybcdfjqx", None)) for t in texts(letters, 60)]
    docs = written(spark, scratch, [(i, t, lang) for i, (t, lang) in enumerate(rows)] + [(999, "aei ust", None)])
    kept = {r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, scratch).collect()}
    assert 999 in kept and len(kept & set(range(120))) >= 118 and len(kept & set(range(120, 180))) <= 6
