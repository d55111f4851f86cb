"""Approximate jobs stay within their stated error against exact answers."""

import pytest

from sparesight.plans import availability as jobs
from tests.compare import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, scale):
    root = data_dir(scale)
    exact = dict(duck(root).sql(
        "SELECT part_no, COUNT(DISTINCT trim(customer_id)) FROM order_lines GROUP BY 1").fetchall())
    got = {r.part_no: r.customers for r in jobs.approx_distinct_customers_per_part(spark, root).collect()}
    assert set(got) == set(exact)
    for part, n in exact.items():
        assert abs(got[part] - n) <= 0.05 * n, (part, got[part], n)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    values = {}
    for wh, qty in con.sql("SELECT trim(warehouse), qty FROM (SELECT DISTINCT ON (order_no, line_no) * "
                           "FROM order_lines) WHERE qty IS NOT NULL").fetchall():
        values.setdefault(wh, []).append(qty)
    got = jobs.order_qty_quantiles(spark, root).collect()
    assert {r.warehouse for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.warehouse])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (r.warehouse, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (r.warehouse, q, v)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hot_parts_cover_every_part_over_one_percent(spark, scale):
    root = data_dir(scale)
    exact = dict(duck(root).sql(
        "WITH ol AS (SELECT DISTINCT ON (order_no, line_no) * FROM order_lines) "
        "SELECT part_no, COUNT(*) / (SELECT COUNT(*) FROM ol) FROM ol GROUP BY 1").fetchall())
    got = {r.part_no: r.share for r in jobs.approx_hot_parts(spark, root).collect()}
    assert {p for p, s in exact.items() if s >= 0.01} <= set(got)
    for p, s in got.items():
        assert exact[p] >= 0.005
        assert abs(s - exact[p]) <= 0.1 * exact[p]
