"""Demand forecast on order lines built here, and the column-width profile."""

import datetime as dt

import pytest

from sparesight.operators.demand import stock_cover, weekly_demand_forecast
from sparesight.operators.reporting import column_widths
from sparesight.schemas import ORDER_LINES, STOCK_LEVELS


def weekly_lines(part, qty_by_week, start=dt.datetime(2024, 1, 1, 9)):
    rows = []
    for w, qty in enumerate(qty_by_week):
        rows.append((5000000000 + w, 1, part, "05 ", "2", "  1", qty, start + dt.timedelta(weeks=w)))
    return rows


def test_steady_demand_forecasts_its_level(spark):
    rows = weekly_lines("100000001", [10] * 60) + weekly_lines("100000002", [0, 40] * 30)
    rows += [(6000000000, 1, "100000003", "ADC", "7", "  2", None, dt.datetime(2024, 12, 2, 8))]
    df = spark.createDataFrame(rows, ORDER_LINES)
    as_of = dt.date(2025, 2, 20)
    got = {(r.part_no, r.weeks_ahead): r for r in weekly_demand_forecast(df, as_of, horizon=4, alpha=0.3).collect()}
    assert [got[("100000001", h)].forecast_qty for h in range(1, 5)] == pytest.approx([10.0] * 4, abs=0.01)
    assert got[("100000001", 1)].week == 2509
    assert 15 <= got[("100000002", 1)].forecast_qty <= 25
    assert got[("100000003", 1)].forecast_qty == 0


def test_forecast_tracks_held_out_weeks(spark):
    history = [20 + (w % 4) for w in range(56)]
    df = spark.createDataFrame(weekly_lines("100000001", history), ORDER_LINES)
    cut = dt.date(2024, 1, 1) + dt.timedelta(weeks=51, days=2)
    held_out = history[52:56]
    got = sorted(weekly_demand_forecast(df, cut, horizon=4).collect(), key=lambda r: r.weeks_ahead)
    mean_abs = sum(abs(r.forecast_qty - a) for r, a in zip(got, held_out)) / 4
    assert mean_abs <= 2.0


def test_column_widths_count_characters(spark):
    df = spark.createDataFrame([("ä" * 12, -1234567, None), ("b", 5, None)], "name string, qty long, note string")
    got = {r.column_name: r.width for r in column_widths(df, null_labels={"note": "Not set up"}).collect()}
    assert got == {"name": 12, "qty": 8, "note": 10}


def test_stock_cover_counts_recent_distinct_lines(spark):
    as_of = dt.date(2024, 6, 12)
    counted = dt.datetime(2024, 6, 1)
    stock = spark.createDataFrame([
        ("100000001", "05 ", 30, 4, 0, counted),      # 26 available
        ("100000001", "ADC", 10, 0, None, counted),   # in transit unknown
        ("100000002", "05 ", 5, 0, 3, counted),       # no demand: no cover figure
        ("100000003", "OTH", 99, 0, 0, counted),      # not a listed warehouse
    ], STOCK_LEVELS)
    line = (5000000000, 1, "100000001", "05 ", "9", "  1", 13, dt.datetime(2024, 6, 12, 23, 59))
    lines = spark.createDataFrame([
        line, line,                                                                      # a copy counts once
        (5000000000, 2, "100000001", "05 ", "2", "  1", 13, dt.datetime(2024, 3, 14, 0, 0)),   # first day
        (5000000000, 3, "100000001", "05 ", "2", "  1", 500, dt.datetime(2024, 3, 13, 23, 0)),  # before the window
        (5000000000, 4, "100000001", "05 ", "2", "  1", 500, dt.datetime(2024, 6, 13, 0, 0)),   # after the run date
        (5000000000, 5, "100000001", "ADC", "2", "  1", None, dt.datetime(2024, 5, 1)),          # NULL quantity
        (5000000000, 6, "100000001", "ADC", "2", "  1", -5, dt.datetime(2024, 5, 2)),            # a return
        (5000000000, 7, "100000004", "ADC", "2", "  1", 26, dt.datetime(2024, 5, 3)),            # demand, no stock
    ], ORDER_LINES)
    got = {(r.part_no, r.warehouse): r for r in stock_cover(stock, lines, as_of).collect()}
    assert set(got) == {("100000001", "05"), ("100000001", "ADC"), ("100000002", "05"), ("100000004", "ADC")}
    a = got[("100000001", "05")]
    assert (a.avail, a.demand_lines, a.demand_qty) == (26, 2, 26)
    assert a.weeks_of_cover == pytest.approx(13.0)
    b = got[("100000001", "ADC")]
    assert (b.in_transit, b.demand_lines, b.demand_qty, b.weeks_of_cover) == (None, 2, -5, None)
    c = got[("100000002", "05")]
    assert (c.demand_lines, c.mean_weekly_qty, c.weeks_of_cover) == (0, 0.0, None)
    d = got[("100000004", "ADC")]
    assert (d.avail, d.in_transit, d.weeks_of_cover) == (None, None, 0.0)
