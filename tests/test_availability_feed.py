"""Report changes from streams in any order equal the differences between whole daily reports."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from sparesight.operators.availability import availability_report
from sparesight.operators.availability_changes import VALUES, report_changes
from sparesight.schemas import CUSTOMER_GROUPS, ORDER_LINES, PART_MASTER, PART_SOURCING, STOCK_LEVELS, SUPPLIER_MASTER
from sparesight.streaming import jobs
from sparesight.streaming.sinks import run_to_end
from tests.test_streaming import land

DAYS = [dt.date(2024, 6, d) for d in range(1, 7)]


@pytest.fixture(scope="module")
def tables(spark):
    """Made up for the test: parts whose stock cancels out on the second count, one never counted, one of another supplier."""
    choose = random.Random(6)
    parts = [f"10000000{i}" for i in range(6)]

    def at(day):
        return dt.datetime(2024, 6, day, choose.randint(0, 23), tzinfo=dt.timezone.utc)

    stock = [(p, wh, q, 1, choose.choice([None, 0]), at(choose.randint(1, 5))) for p in parts[:4] for wh, q in (("05 ", 5), ("ADC", 7))]
    stock += [("100000004", "05 ", 3, 1, 0, at(2)), ("100000004", "ADC", -3, -1, 0, at(4)), ("100000004", "12 ", 9, 0, 0, at(1))]
    lines = [(n, 1, choose.choice(parts), choose.choice(["05 ", "ADC", "12 "]), choose.choice("2273"), f" {choose.randint(1, 4)}",
              choose.choice([None, 0, 2, 3]), at(choose.randint(1, 6))) for n in range(120)]
    return {"part_master": spark.createDataFrame([(p, "d", "0", "1", at(1)) for p in parts], PART_MASTER),
            "part_sourcing": spark.createDataFrame([(p, "****", "1", "31000" if p != parts[0] else "77777") for p in parts], PART_SOURCING),
            "supplier_master": spark.createDataFrame([("31000", "s", "ZA")], SUPPLIER_MASTER),
            "customer_groups": spark.createDataFrame([("G", "1"), ("G", "2"), ("H", "2"), ("None", "9")], CUSTOMER_GROUPS),
            "stock_levels": spark.createDataFrame(stock, STOCK_LEVELS), "order_lines": spark.createDataFrame(lines, ORDER_LINES)}


def daily_differences(t):
    found, before = [], {}
    for day in DAYS:
        end = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
        report = availability_report(t["part_master"], t["stock_levels"].where(F.col("counted_at") < end), t["part_sourcing"],
                                     t["supplier_master"], t["order_lines"].where(F.col("entered_at") < end), t["customer_groups"])
        now = {(r.group_name, r.part_no): tuple(r[v] for v in VALUES) for r in report.collect()}
        for key in now.keys() | before.keys():
            if now.get(key) != before.get(key):
                change = "added" if key not in before else "removed" if key not in now else "changed"
                found.append((day, *key, change, *now.get(key, (None,) * 6)))
        before = now
    return sorted(found, key=str)


def test_changes_equal_differences_of_daily_reports(spark, tables):
    t = tables
    found = report_changes(t["part_master"], t["part_sourcing"], t["stock_levels"], t["order_lines"], t["customer_groups"])
    expected = daily_differences(t)
    assert {r[3] for r in expected} == {"added", "changed", "removed"}
    assert sorted((tuple(r.asDict().values()) for r in found.withColumn("part_no", F.col("part_no").cast("long")).collect()),
                  key=str) == expected


def test_stream_gives_the_same_whatever_the_order_and_repeats(spark, scratch, tables):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    for name in ("part_master", "part_sourcing", "supplier_master", "customer_groups"):
        land(spark, tables[name], source, name, 0)
    feed = jobs.AvailabilityFeed.under(os.path.join(scratch, "feed"))
    feed.changes.fold_every = feed.lines.fold_every = 2
    late = F.col("entered_at") > F.lit(dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc))
    landed = [(tables["order_lines"].where(late), None), (tables["order_lines"].where("order_no % 2 = 0"), tables["stock_levels"].limit(5)),
              (tables["order_lines"], tables["stock_levels"])]
    for i, (lines, stock) in enumerate(landed):
        land(spark, lines, source, "order_lines", i)
        if stock is not None:
            land(spark, stock, source, "stock_levels", i)
        else:
            land(spark, tables["stock_levels"].where("false"), source, "stock_levels", i)
        run_to_end(jobs.start_availability_feed(spark, source, feed, os.path.join(scratch, "ck")))
    assert sorted((tuple(r) for r in feed.read_changes(spark).collect()), key=str) == daily_differences(tables)
    report = availability_report(*(tables[n] for n in ("part_master", "stock_levels", "part_sourcing", "supplier_master",
                                                       "order_lines", "customer_groups")))
    current = feed.read_report(spark)
    assert sorted(map(str, current.collect())) == sorted(map(str, report.select(*current.columns).collect()))
