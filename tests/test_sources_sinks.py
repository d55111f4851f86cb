"""Round trips through the file sources and sinks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sparesight.operators import purchasing as pu
from sparesight.schemas import ORDER_REQUEST_CSV, ORDER_REQUESTS, PROMISE_UPDATE_CSV, PROMISE_UPDATES
from sparesight.sources.files import read_batches, read_documents
from sparesight.sources.jdbc import read_jdbc, run_sql
from sparesight.sources.sinks import (committed_folders, folder_value, read_snapshot, write_report, write_snapshot)

AS_OF = dt.date(2024, 6, 12)


def write_csv(folder, name, header, rows, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="iso-8859-1", newline="") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join("" if v is None else str(v) for v in r) + "\n")
    os.utime(path, (mtime, mtime))
    return path


def test_read_batches_keeps_file_order(spark, scratch):
    header = list(ORDER_REQUEST_CSV)
    first = [(100000000 + i, 1.5 * i, 2430, i % 7) for i in range(250)]
    second = [(None, None, None, None), (123456789, 2.0, 2420, 3)]
    write_csv(scratch, "b.csv", header, first, 1_700_000_000)
    write_csv(scratch, "a.csv", header, second, 1_700_000_100)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_batches(spark, scratch, ORDER_REQUEST_CSV, ORDER_REQUESTS)
        rows = sorted(df.collect(), key=lambda r: (r.batch_id, r.seq))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # b.csv was modified first, so its batch id is smaller.
    assert [r.source_file for r in rows[:1] + rows[-1:]] == ["b.csv", "a.csv"]
    first_id, second_id = rows[0].batch_id, rows[-1].batch_id
    assert first_id < second_id
    assert [(r.batch_id, r.seq, r.pn) for r in rows[:250]] == [(first_id, i, 100000000 + i) for i in range(250)]
    assert [(r.batch_id, r.seq, r.pn, r.qty) for r in rows[250:]] == [
        (second_id, 0, None, None), (second_id, 1, 123456789, 2.0)]
    lines = pu.order_entry_lines(df, AS_OF).where(f"batch_id = {second_id}").collect()
    assert [(r.seq, r.position) for r in lines] == [(1, 0)]


def test_read_batches_decodes_latin1_comments(spark, scratch):
    # Made-up promise file with a non-ASCII comment.
    write_csv(scratch, "p.csv", list(PROMISE_UPDATE_CSV), [(1000000001, 1, 2430, 3, "Lieferung verzögert")],
              1_700_000_000)
    df = read_batches(spark, scratch, PROMISE_UPDATE_CSV, PROMISE_UPDATES)
    assert df.collect()[0].note == "Lieferung verzögert"


def test_read_documents_plain_and_decoded(spark, scratch):
    with open(os.path.join(scratch, "letter.txt"), "w", encoding="utf-8") as fh:
        fh.write("Please replace 123 45 67-89 by 987654321.")
    with open(os.path.join(scratch, "scan.bin"), "wb") as fh:
        fh.write(b"\x00\x01garbage")
    plain = {r.file_name: r.text for r in read_documents(spark, scratch, glob="*.txt").collect()}
    assert plain == {"letter.txt": "Please replace 123 45 67-89 by 987654321."}

    def decoder(content: bytes) -> str:
        if content.startswith(b"\x00"):
            raise ValueError("unreadable")
        return content.decode("utf-8").upper()

    decoded = {r.file_name: r.text for r in read_documents(spark, scratch, decoder=decoder).collect()}
    assert decoded == {"letter.txt": "PLEASE REPLACE 123 45 67-89 BY 987654321.", "scan.bin": None}


def test_write_report_rerun_replaces_only_its_date(spark, scratch):
    df = spark.createDataFrame([("G1", 1), ("G2", 2)], "group_name string, n int")
    write_report(df, scratch, dt.date(2024, 6, 11), by=["group_name"])
    write_report(df, scratch, AS_OF, by=["group_name"])
    write_report(df.where("n = 1"), scratch, AS_OF, by=["group_name"])
    assert sorted(d for d in os.listdir(os.path.join(scratch, "run_date=2024-06-11"))
                  if d.startswith("group_name=")) == ["group_name=G1", "group_name=G2"]
    again = [d for d in os.listdir(os.path.join(scratch, "run_date=2024-06-12")) if d.startswith("group_name=")]
    assert again == ["group_name=G1"]
    back = spark.read.parquet(scratch)
    assert sorted((str(r.run_date), r.group_name) for r in back.collect()) == [
        ("2024-06-11", "G1"), ("2024-06-11", "G2"), ("2024-06-12", "G1")]


def test_folder_value_is_the_written_name(spark, scratch):
    df = spark.createDataFrame([("A/B: 50% [x]'\t\"#",), ("plain name",)], "g string").withColumn("n", F.lit(1))
    target = write_report(df, scratch, AS_OF, by=["g"])
    names = {r[0] for r in df.select(F.concat(F.lit("g="), folder_value("g"))).collect()}
    assert names == {d for d in os.listdir(target) if d.startswith("g=")}


def test_snapshots_expose_only_complete_versions(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    write_snapshot(df, scratch, version="0001")
    os.makedirs(os.path.join(scratch, "version=0002"))  # a write that never finished
    assert committed_folders(spark, scratch, "version=") == ["version=0001"]
    write_snapshot(df.withColumn("v", F.lit("b")), scratch, version="0003")
    assert read_snapshot(spark, scratch).collect()[0].v == "b"


def test_run_sql_binds_values(spark):
    groups = spark.createDataFrame([("A B", "  1"), ("C", "  2")], "group_name string, customer_id string")
    got = run_sql(spark, "SELECT customer_id FROM {g} WHERE group_name = :name", tables={"g": groups}, name="A B")
    assert [r.customer_id for r in got.collect()] == ["  1"]
    # A value that would break spliced SQL is just a value here.
    assert run_sql(spark, "SELECT * FROM {g} WHERE group_name = :name", tables={"g": groups},
                   name="x' OR '1'='1").count() == 0


def test_jdbc_round_trip_on_embedded_derby(spark, scratch):
    url = f"jdbc:derby:{scratch}/erp;create=true"
    lines = spark.range(0, 100).select((F.col("id") + 1000).alias("order_no"),
                                       (F.col("id") % 7).cast("string").alias("status"))
    try:
        (lines.write.format("jdbc").option("url", url).option("dbtable", "order_lines")
         .option("createTableColumnTypes", "status VARCHAR(4)").mode("overwrite").save())
    except Exception as exc:
        pytest.skip(f"no embedded JDBC driver available: {exc}")
    back = read_jdbc(spark, url, "order_lines", partition_column="order_no", lower_bound=1000,
                     upper_bound=1100, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(back.where("status = '2'").collect()) == sorted(lines.where("status = '2'").collect())
