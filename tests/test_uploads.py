"""Uploaded CSV folders and document folders as job input."""

import csv
import datetime as dt
import os

from sparesight.plans.identifiers import scan_documents
from sparesight.plans.uploads import process_uploads
from sparesight.schemas import ORDER_REQUEST_CSV, PO_LINES, PROMISE_UPDATE_CSV, PROMISE_UPDATES
from sparesight.sources.files import read_batches, read_documents
from sparesight.sources.sinks import read_snapshot

AS_OF = dt.date(2024, 6, 12)


def upload(folder, name, header, rows):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="iso-8859-1", newline="") as fh:
        csv.writer(fh, quoting=csv.QUOTE_ALL).writerows([list(header), *rows])
    os.utime(path, (1_700_000_000, 1_700_000_000))


def test_files_with_equal_times_are_batches_of_their_own(spark, scratch):
    for i in range(60):
        upload(scratch, f"{i:02}.csv", PROMISE_UPDATE_CSV, [(1000000001, i, 2430, 3, "")] * 2)
    rows = read_batches(spark, scratch, PROMISE_UPDATE_CSV, PROMISE_UPDATES).collect()
    assert len({r.batch_id for r in rows}) == 60
    assert [r.po_line for r in sorted(rows, key=lambda r: (r.batch_id, r.seq))] == [i for i in range(60) for _ in "ab"]


def test_uploads_give_ledger_snapshot_and_rejects(spark, scratch):
    # Made-up comment with every character that CSV must protect.
    note = '  late, says "Müller"\nsee mail \\ '
    orders, promises, out = (os.path.join(scratch, n) for n in ("orders", "promises", "out"))
    upload(orders, "a.csv", ORDER_REQUEST_CSV, [(123456789, 2, 2430, 7), ("", "", "", "")])
    upload(orders, "none.csv", ORDER_REQUEST_CSV, [])
    open(os.path.join(orders, "no byte+.csv"), "w").close()
    upload(promises, "stops.csv", PROMISE_UPDATE_CSV, [("", "", 2430, 1, ""), (1, 1, 2440, 1, "")])
    upload(promises, "works.csv", PROMISE_UPDATE_CSV, [(1, 1, 2441, 6, note), (9, 9, 2441, 1, "")])
    line = (1, 1, "S", "P", 5, True, 2425, 2, None, dt.datetime(2024, 1, 1))
    ledger = process_uploads(spark, orders, promises, spark.createDataFrame([line], PO_LINES), out, AS_OF)
    assert {(r.kind, os.path.basename(r.source_path)): (r.rows_read, r.accepted, r.rejected) for r in ledger.collect()} == {
        ("order", "a.csv"): (2, 1, 1), ("order", "none.csv"): (0, 0, 0), ("order", "no%20byte+.csv"): (0, 0, 0),
        ("promise", "stops.csv"): (2, 0, 2), ("promise", "works.csv"): (2, 1, 1)}
    po = read_snapshot(spark, os.path.join(out, "po_snapshot")).collect()[0]
    assert (po.prom_week, po.prom_day, po.updated) == (2441, 5, True) and po.note.startswith(note)
    rejects = spark.read.parquet(os.path.join(out, "upload_rejects")).collect()
    assert sorted(r.reason for r in rejects) == ["no_part", "stopped", "stopped", "unknown"]


def test_document_folder_gives_a_record_for_every_file(spark, scratch):
    files = os.path.join(scratch, "files")
    os.makedirs(files)
    # Made-up letters; the last one holds bytes that are no UTF-8.
    for name, content in {"two.txt": b"123 45 67-89, 123456789\n", "empty.txt": b"", "bytes.txt": b"\xff 987654321"}.items():
        with open(os.path.join(files, name), "wb") as fh:
            fh.write(content)
    rows = {r.subject.split()[-1]: r for r in scan_documents(spark, read_documents(spark, files), scratch, AS_OF).collect()}
    assert {k: (r.matches, r.parts) for k, r in rows.items()} == {"two.txt": (2, 1), "empty.txt": (0, 0), "bytes.txt": (1, 1)}
    assert spark.read.parquet(rows["two.txt"].attachment).where(f"doc_id = {rows['two.txt'].doc_id}").count() == 2
