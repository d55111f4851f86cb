"""Boundary cases of every replenishment rule, on lines built here."""

from decimal import Decimal

import pytest

from sparesight.operators import replenishment as rp
from sparesight.schemas import REPLEN_SUGGESTIONS


def line(seq, supplier="9577S", air="9577A", pn=None, sug=1, bo=0, avail=100, rns=0, weight="1.000",
         repl=None, new_pn=None, line_type="S "):
    w = None if weight is None else Decimal(weight)
    return (seq, supplier, air, line_type, pn if pn is not None else 100000000 + seq, sug, 0, bo, avail, rns, w,
            None, repl, new_pn)


CASES = [
    # (line, reason, action, mode)
    (line(1, supplier="X4410   "), "no_route", "hold", None),
    (line(2, supplier="9577    "), "no_route", "hold", None),
    (line(3, avail=None), "no_data", "hold", None),
    (line(4, rns=None), "no_data", "hold", None),
    (line(5, repl="11"), "replaced", "erase", None),
    (line(6, repl="22\t"), "replaced", "erase", None),
    (line(7, repl="31"), "air", "ship", "air"),
    # draw = 151 / (999 + 0.01) = 0.15114... is low stock; 151 / 1000.01 is not.
    (line(8, sug=151, avail=999, weight="0.001"), "low_stock", "hold", None),
    (line(9, sug=151, avail=1000, weight="0.001"), "air", "ship", "air"),
    # negative availability gives a negative draw, which passes the stock test
    (line(10, avail=-50, weight="0.5"), "air", "ship", "air"),
    (line(11, sug=None), "invalid_input", "hold", None),
    (line(12, bo=None), "invalid_input", "hold", None),
    (line(13, weight=None), "invalid_input", "hold", None),
    # South Africa: limit 1.5 without back orders, 5.0 with, inclusive
    (line(14, weight="1.500"), "air", "ship", "air"),
    (line(15, weight="1.501"), "surface", "ship", "boat"),
    (line(16, weight="5.000", bo=1), "air", "ship", "air"),
    (line(17, weight="5.001", bo=3), "surface", "ship", "boat"),
    (line(18, weight="0.750", sug=2), "air", "ship", "air"),
    (line(19, weight="0.751", sug=2), "surface", "ship", "boat"),
    # within the limit without a valid air supplier: erased, zero weight included
    (line(20, air=None), "needs_air_supplier", "erase", None),
    (line(21, air="50888DS"), "needs_air_supplier", "erase", None),
    (line(22, air=None, weight="0.000"), "needs_air_supplier", "erase", None),
    (line(23, weight="0.000"), "surface", "ship", "boat"),
    (line(24, weight="-1.000"), "undecided", "hold", None),
    (line(25, supplier="9588S", air=" 9588A\t"), "air", "ship", "air"),
    # UK: no air without back orders; limit 10 with back orders
    (line(26, supplier="50888", air="50888DS", bo=0, weight="0.100"), "surface", "ship", "truck"),
    (line(27, supplier="50888PRO", air="50888DS", bo=2, weight="10.000"), "air", "ship", "air"),
    (line(28, supplier="50888PRO", air="50888DS", bo=2, weight="10.001"), "surface", "ship", "truck"),
    (line(29, supplier="50888", air="9577A", bo=2, weight="1.000"), "needs_air_supplier", "erase", None),
    (line(30, supplier="50888", air="50888DS", bo=2, weight="-1.000"), "undecided", "hold", None),
    # UK without back orders ships by truck even with a missing weight-free surface rule
    (line(31, supplier="50888", air=None, bo=0, weight="99.000"), "surface", "ship", "truck"),
]


@pytest.fixture(scope="module")
def decided(spark):
    rows = [c[0] for c in CASES]
    # The same part twice for one supplier: both lines are held as duplicates.
    rows += [line(40, pn=555000001), line(41, pn=555000001, repl="11")]
    df = spark.createDataFrame(rows, REPLEN_SUGGESTIONS)
    return {r.seq: r for r in rp.decisions(df).collect()}


@pytest.mark.parametrize("case", CASES, ids=[str(c[0][0]) for c in CASES])
def test_rule(decided, case):
    row, reason, action, mode = case
    got = decided[row[0]]
    assert (got.reason, got.action, got.mode) == (reason, action, mode)


def test_duplicates_win_over_replacement(decided):
    assert decided[40].reason == "duplicate"
    assert decided[41].reason == "duplicate"


def test_one_decision_per_line(decided):
    assert len(decided) == len(CASES) + 2


def test_decisions_do_not_depend_on_partitioning(spark):
    rows = [c[0] for c in CASES]
    df = spark.createDataFrame(rows, REPLEN_SUGGESTIONS)
    a = sorted(rp.decisions(df.repartition(1)).collect())
    b = sorted(rp.decisions(df.repartition(7, "seq")).collect())
    assert a == b


def test_metrics_are_exact_decimals(spark):
    df = spark.createDataFrame([line(1, sug=3, avail=0, rns=0, weight="0.333")], REPLEN_SUGGESTIONS)
    r = rp.suggestion_line_metrics(df).collect()[0]
    assert r.available == 0
    assert r.draw == pytest.approx(300.0)
    assert r.line_weight == pytest.approx(0.999)


def test_line_issues(spark):
    rows = [line(1, supplier="OTHER"), line(2, avail=None, sug=None, bo=None, weight=None, air=None),
            line(3, weight="-1.000", pn=100000003)]
    parts = spark.createDataFrame([("100000003",)], "part_no string")
    issues = {(r.seq, r.issue) for r in rp.line_issues(spark.createDataFrame(rows, REPLEN_SUGGESTIONS), parts)
              .collect()}
    assert issues == {(1, "no_route"), (1, "unknown_part"), (2, "unknown_part"), (2, "missing_stock"),
                      (2, "missing_qty"), (2, "missing_backorders"), (2, "missing_weight"),
                      (2, "invalid_air_supplier"), (3, "negative_weight")}


def test_weight_imputation_recovers_held_out_weights(spark):
    """Weights follow the item noun; hiding some must give them back from similar parts."""
    nouns = {"valve": "2.000", "bracket": "0.500", "pump": "7.000"}
    rows, parts, hidden = [], [], {}
    seq = 0
    for noun, weight in nouns.items():
        for k in range(6):
            pn = 200000000 + seq
            parts.append((str(pn), f"{noun} model {k}"))
            hide = k in (1, 4)
            rows.append(line(seq, pn=pn, weight=None if hide else weight))
            if hide:
                hidden[seq] = float(weight)
            seq += 1
    rows.append(line(seq, pn=299999999, weight="-1.000"))
    parts.append(("299999999", "valve spare"))
    hidden[seq] = 2.0
    df = spark.createDataFrame(rows, REPLEN_SUGGESTIONS)
    part_df = spark.createDataFrame(parts, "part_no string, description string")
    got = {r.seq: r for r in rp.impute_unit_weights(df, part_df).collect()}
    for s, w in hidden.items():
        assert got[s].method == "description"
        assert got[s].imputed_weight == pytest.approx(w)
        assert got[s].reason != "invalid_input"
    assert all(got[s].method == "observed" for s in got if s not in hidden)
