"""Reports go to their recipients once, and again only when their rows change."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparesight.plans.mailing import mail_reports, report_digests, run_mailing
from tests.compare import data_dir

MONDAY, TUESDAY, WEDNESDAY = (dt.date(2024, 6, d) for d in (10, 11, 12))


@pytest.fixture()
def tables(spark):
    """Made up for the test: two reports with rows and one without, and recipients of two of them."""
    rows = spark.createDataFrame([("A/B", 1, "x"), ("A/B", 2, None), ("C", 1, "x")], "grp string, n int, note string")
    names = spark.createDataFrame([("A/B",), ("A/B",), ("C",), ("Empty",)], "report string")
    people = spark.createDataFrame([("A/B", "z@example.com"), ("A/B", "a@example.com"), ("A/B", "z@example.com"),
                                    ("Empty", "e@example.com"), ("Other", "o@example.com")], "report string, address string")
    return rows, names, people


def mailed(found):
    return {r.report: (r.report_rows, r.recipients) for r in found.collect()}


def test_only_changed_reports_are_mailed_again(spark, scratch, tables):
    rows, names, people = tables

    def mail(today, day):
        return mailed(mail_reports(today, "grp", names, people, "stock", day, scratch))

    assert mail(rows, MONDAY) == {"A/B": (2, "a@example.com; z@example.com"), "C": (1, ""), "Empty": (0, "e@example.com")}
    assert mail(rows, MONDAY) == {}
    assert mail(rows.orderBy(F.desc("n")).repartition(3), TUESDAY) == {}
    more = rows.unionByName(spark.createDataFrame([("C", 1, "x")], rows.schema))
    assert mail(more, WEDNESDAY) == {"C": (2, "")}
    assert mail(rows, WEDNESDAY) == {}
    messages = spark.read.parquet(f"{scratch}/messages_stock")
    assert messages.count() == 4
    for row in messages.collect():  # the written report has the rows that the message states
        assert spark.read.option("header", True).csv(row.attachment).count() == row.report_rows
        assert row.report in row.subject and row.run_date.strftime("%d-%m-%y") in row.subject


def test_an_interrupted_run_adds_the_missing_messages(spark, scratch, tables):
    rows, names, people = tables
    mail_reports(rows.where("grp = 'C'"), "grp", names.where("report = 'C'"), people, "stock", MONDAY, scratch)
    assert set(mailed(mail_reports(rows, "grp", names, people, "stock", MONDAY, scratch))) == {"A/B", "Empty"}


def test_digest_tells_nulls_and_repeated_rows_apart(spark):
    def digest(values):
        rows = spark.createDataFrame([("r", *v) for v in values], "report string, a string, b string")
        return report_digests(rows, "report").first().digest
    made = [[("x", None)], [(None, "x")], [("x", None), ("x", None)], [("x", ""), ("", "x")], [("x", "x"), ("", "")]]
    assert len({digest(v) for v in made}) == len(made)
    assert digest(made[3]) == digest(made[3][::-1])


def test_availability_and_decision_reports_of_three_days(spark, scratch):
    root = data_dir("sf0.001")
    people = spark.createDataFrame([("UK", "u@example.com")], "report string, address string")
    days = [WEDNESDAY, MONDAY, TUESDAY]
    first = run_mailing(spark, root, people, days, scratch).collect()
    groups = {r[0] for r in spark.read.parquet(f"{root}/customer_groups.parquet").select("group_name").distinct().collect()}
    assert {r.report for r in first if r.run_date == MONDAY} == groups | {"South Africa", "UK"}
    assert not [r for r in first if r.run_date > MONDAY and r.kind == "replenishment"]
    assert len({(r.run_date, r.kind, r.report) for r in first}) == len(first)
    assert sorted(run_mailing(spark, root, people, days, scratch).collect()) == sorted(first)
