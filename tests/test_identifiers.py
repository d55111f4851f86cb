"""Identifier and part-number scans against a direct Python reading of the rules."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparesight.operators import identifiers as ids

WS = "[ \t\n\r\f\x0b\xa0]"
BODY = f"[0-9]{{3}}{WS}?[0-9]{{2}}{WS}?[0-9]{{2}}-?[0-9]{{2}}"
BOUNDED = re.compile(f"(?<![0-9]){BODY}(?![0-9])", re.ASCII)
CONSUMING = re.compile(f"[^0-9]{BODY}[^0-9]", re.ASCII)

# Texts made up for the test: numbers at both ends, adjacent numbers, numbers inside
# longer digit runs, full-width digits, line breaks and no-break spaces inside numbers.
TEXTS = [
    "123 45 67-89",
    "123456789 and 987654321",
    "see 123 45 67-89,111222333.",
    "order 1123456789 end",
    "a123456789b123456789c",
    "x 123\n45\t67-89 y",
    "p\xa0123\xa045 67-89 q",
    "１２３４５６７８９ full width",
    "12345678 too short, 1234567890 too long",
    "123  45 67-89 double blank",
    "",
    None,
]


def expected_matches(text, pattern):
    if text is None:
        return []
    return [m.group(0) for m in pattern.finditer(text)]


def run(spark, texts, mode):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {}
    for r in ids.document_part_numbers(df, mode).collect():
        out.setdefault(r.doc_id, []).append((r.position, r.raw_match, r.part_no))
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("mode,pattern", [("boundary", BOUNDED), ("consuming", CONSUMING)])
def test_document_scan_examples(spark, mode, pattern):
    got = run(spark, TEXTS, mode)
    for i, text in enumerate(TEXTS):
        want = [(p, m, re.sub("[^0-9]", "", m)) for p, m in enumerate(expected_matches(text, pattern))]
        assert got.get(i, []) == want, (text, got.get(i))


alphabet = st.sampled_from(list("0123456789") * 3 + [" ", "-", "\n", "\xa0", "a", "１"])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet, max_size=60), min_size=1, max_size=8))
def test_document_scan_random(spark, texts):
    for mode, pattern in (("boundary", BOUNDED), ("consuming", CONSUMING)):
        got = run(spark, texts, mode)
        for i, text in enumerate(texts):
            want = [(p, m, re.sub("[^0-9]", "", m)) for p, m in enumerate(expected_matches(text, pattern))]
            assert got.get(i, []) == want


def classify(text):
    if not text:
        return ("none", None)
    for kind, pat in (("po", r"[0-9]{10}"), ("part", r"[0-9]{9}")):
        m = re.search(pat, text, re.ASCII)
        if m:
            return (kind, m.group(0))
    m = re.search(r"[0-9]{3} [0-9]{2} [0-9]{2}-[0-9]{2}", text, re.ASCII)
    return ("part", re.sub("[^0-9]", "", m.group(0))) if m else ("none", None)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet, max_size=40)), min_size=1, max_size=10))
def test_snippet_classification_random(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "event_id long, text string")
    got = {r.event_id: (r.kind, r.value) for r in ids.snippet_identifiers(df).collect()}
    assert got == {i: classify(t) for i, t in enumerate(texts)}


def test_snippet_priority_is_by_pattern(spark):
    # Made-up clipboard texts: a part before an 11-digit run still yields a PO.
    texts = ["part 123 45 67-89 on order 12345678901", "100000013", "nothing here", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "event_id long, text string")
    got = {r.event_id: (r.kind, r.value) for r in ids.snippet_identifiers(df).collect()}
    assert got == {0: ("po", "1234567890"), 1: ("part", "100000013"), 2: ("none", None), 3: ("none", None)}
    rec = {r.event_id: r.value for r in ids.recognised_identifiers(
        df.selectExpr("event_id", "timestamp'2024-01-01' AS ts", "'d1' AS desk", "text")).collect()}
    assert rec == {0: "1234567890", 1: "100000013     "}


def test_part_number_with_a_final_line_break_is_no_number(spark):
    from sparesight.functions.identifiers import normalize_part_number
    df = spark.createDataFrame([("123 45 67-89",), ("123 45 67-89\n",)], "t STRING")
    assert [r[0] for r in df.select(normalize_part_number("t")).collect()] == [123456789, None]
