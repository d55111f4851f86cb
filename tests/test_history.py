"""Reports over past weeks: waits on hold, weekly air share, promise slippage and the forecast's backtest."""

import datetime as dt

import pytest

from sparesight.operators import demand, purchasing as pu, replenishment as rp
from sparesight.plans.replenishment import held_suggestion_waits
from sparesight.sources.tables import Tables
from tests.compare import assert_same, data_dir, duck

AS_OF = dt.date(2024, 6, 12)
BACKTEST = """
WITH o AS (SELECT DISTINCT order_no, line_no, part_no, coalesce(qty, 0) AS qty,
                  date_trunc('week', entered_at)::DATE AS w FROM order_lines WHERE entered_at < '2024-06-10'),
p AS (SELECT DISTINCT part_no FROM o WHERE w >= '2024-01-01'),
t AS (SELECT ('2024-04-01'::DATE + 7 * i::INT)::DATE AS t FROM range(10) r(i)),
e AS (SELECT p.part_no, t, coalesce(sum(qty) FILTER (w = t), 0) AS a,
             coalesce(sum(qty) FILTER (w < t AND w >= t - 91), 0) / 13 AS m,
             coalesce(sum(qty * 0.3::DOUBLE * 0.7::DOUBLE ** ((t - w) / 7 - 1)) FILTER (w < t AND w >= t - 364), 0) AS f
      FROM p CROSS JOIN t JOIN o ON o.part_no = p.part_no GROUP BY ALL)
SELECT part_no, sum(a)::BIGINT AS actual, avg(abs(m - a)) AS mean_error, avg(abs(f - a)) AS forecast_error
FROM e GROUP BY 1
"""


def test_backtest_equals_week_by_week_predictions(spark):
    root = data_dir("sf0.001")
    assert_same(demand.forecast_backtest(Tables(spark, root).order_lines, AS_OF), duck(root), BACKTEST)


def test_waits_end_by_state_absence_or_not_at_all(spark):
    weeks = [dt.datetime(2024, 12, 23, 12) + dt.timedelta(weeks=k) for k in (0, 1, 5, 6)]  # weeks without a run do not count
    states = {1: ["hold", "hold", "hold", "ship"], 2: ["hold", None, "hold", "hold"], 3: ["erase", "hold", "erase", None]}
    rows = [("S", pn, weeks[i], s) for pn, found in states.items() for i, s in enumerate(found) if s]
    waits = rp.hold_waits(spark.createDataFrame([*rows, rows[0]], "supplier string, pn long, run_at timestamp, action string"))
    day = [w.date() for w in weeks]
    assert sorted(tuple(r)[1:] for r in waits.collect()) == [
        (1, day[0], day[2], 3, "ship"), (2, day[0], day[0], 1, "gone"), (2, day[2], day[3], 2, "open"),
        (3, day[1], day[1], 1, "erase")]


def test_history_is_decided_run_by_run(spark, scratch):
    root = data_dir("odd")
    history = Tables(spark, root).suggestion_history
    run = history.agg({"run_id": "max"}).first()[0]
    alone = rp.decisions(history.where(f"run_id = {run}")).collect()
    together = rp.decide(history, ["run_id"]).where(f"run_id = {run}").select(*rp.DECISION_COLUMNS).collect()
    assert sorted(map(str, alone)) == sorted(map(str, together)) and alone
    assert held_suggestion_waits(spark, root, scratch).count() > 0


def test_air_share_counts_but_does_not_weigh_negative_lines(spark):
    at = dt.datetime(2024, 12, 30, 1)
    rows = [("S", at, "ship", "air", 2.0, 3, 6.0), ("S", at, "ship", "boat", -1.0, 3, -3.0),
            ("S", at, "ship", "truck", 1.0, 2, 2.0), ("S", at, "hold", None, 1.0, 2, 2.0)]
    decided = spark.createDataFrame(rows, "supplier string, run_at timestamp, action string, mode string, "
                                          "unit_weight double, sug_qty long, line_weight double")
    assert [tuple(r) for r in rp.air_share_by_week(decided).collect()] == [("S", 2501, 1, 2, 6.0, 2.0, 0.75)]


def test_slippage_counts_calendar_weeks(spark):
    lines = spark.createDataFrame([(1, 1, "A ", True, 2452), (1, 2, "A", False, 2499), (2, 1, "A", True, 2410), (3, 1, "B", True, 1)],
                                  "po long, po_line int, supplier_id string, is_open boolean, prom_week int")
    log = spark.createDataFrame([(1, 1, 1, 1, 2452, 2453), (1, 2, 1, 1, 2453, 2501), (1, 3, 1, 2, 2499, 2501)],
                                "batch_id long, seq long, po long, po_line int, old_week int, new_week int")
    assert [tuple(r) for r in pu.supplier_slippage(log, lines).collect()] == [("A", 2, 2, 3, 1, 0, 1, pytest.approx(1.0), 1)]
