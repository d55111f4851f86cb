"""Pages written to WARC files with an index, and read back by byte range.

Each record is a gzip member of its own. Writing gives an index row per record
with file, offset, length, URL and payload digest. Reading starts from index
rows: they are sorted by place, neighbouring ranges are joined into one read,
and only the chosen records are unpacked.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparesight.llm.storage import stored
from sparesight.session import shared_dir

# Ids are text within Python, because pandas turns whole numbers with nulls among them into floating point.
INDEX_SCHEMA = "id string, url string, digest string, file string, offset long, length long"
RECORD_SCHEMA = ("id string, url string, record_type string, refers_to string, digest string, payload_bytes long, "
                 "payload binary")
RECORD_ID = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK_BYTES = 32 << 20
BATCH_BYTES = 16 << 20


def build_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                 date: str) -> bytes:
    """One packed record. A revisit names the record with the same payload and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Date", date),
            ("WARC-Record-ID", f"<{RECORD_ID}{'' if page_id is None else page_id}>"),
            ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", str(len(body)))]
    if url is not None:
        head.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", compresslevel=3, mtime=0)


def parse_record(packed: bytes) -> tuple:
    """The columns of ``RECORD_SCHEMA`` from one packed record."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(v) for k, _, v in (line.partition(b": ") for line in http.split(b"\r\n")) if k == b"Content-Length")

    def page(name: str) -> str | None:
        return fields.get(name, "").strip("<>").removeprefix(RECORD_ID) or None
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To"),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), size,
            payload if fields["WARC-Type"] == "response" else None)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_revisit_bytes: int = 1000) -> DataFrame:
    """Write every row as a WARC record under ``folder`` and return the index.

    Of rows with equal payloads of at least ``least_revisit_bytes``, the one
    with the largest id is a response and the others revisit it. A null
    payload is an empty one. Every task attempt writes a file of its own, and
    the index names only files of attempts that succeeded, so a repeated task
    leaves no record twice in the index. An empty table gives an empty index. ``folder`` must be reachable by all
    executors.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    seen = stored(rows.where((F.octet_length("payload") >= least_revisit_bytes) & F.col("id").isNotNull())
                  .select("id", "digest"), "payload-digests")
    firsts = seen.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least"))
    revisits = (seen.join(firsts.where("least != refers_to").drop("least"), "digest").where("id != refers_to")
                .select("id", "digest", "refers_to").distinct())

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        store.create_dir(root, recursive=True)
        offset = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for frame in frames:
                index = []
                for page_id, digest, url, body, refers_to in frame.itertuples(index=False):
                    record = build_record(page_id, url, body, digest, refers_to, date)
                    out.write(record)
                    index.append((page_id, url, digest, name, offset, len(record)))
                    offset += len(record)
                yield pd.DataFrame(index, columns=["id", "url", "digest", "file", "offset", "length"])

    kinds = (rows.join(revisits, ["id", "digest"], "left")
             .select(F.col("id").cast("string"), "digest", "url", "payload", F.col("refers_to").cast("string")))
    return stored(kinds.mapInPandas(write, INDEX_SCHEMA).withColumn("id", F.col("id").cast("long")), "archive-index")


def read_records(index: DataFrame, folder: str, most_gap: int = 1 << 16) -> DataFrame:
    """The records that the index rows name, with their payloads.

    Rows are dealt out by file and block of ``BLOCK_BYTES`` and sorted by
    offset. Ranges at most ``most_gap`` bytes apart are read together. The
    payload of a revisit is null; its digest and size are those of the full payload.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for frame in frames:
            ends = (frame["offset"] + frame["length"]).shift()
            apart = (frame["file"] != frame["file"].shift()) | (frame["offset"] - ends > most_gap) | \
                (frame["offset"] < ends)
            part = (frame["length"].cumsum() // BATCH_BYTES).diff().fillna(0) > 0
            for _, run in frame.groupby((apart | part).cumsum(), sort=False):
                start, last = int(run["offset"].iloc[0]), run.iloc[-1]
                with store.open_input_file(f"{root}/{run['file'].iloc[0]}") as source:
                    data = source.read_at(int(last["offset"] + last["length"]) - start, start)
                yield pd.DataFrame([parse_record(data[o - start:o - start + n])
                                    for o, n in zip(run["offset"], run["length"])], columns=columns)

    placed = index.select("file", "offset", "length", F.floor(F.col("offset") / BLOCK_BYTES).alias("block"))
    # the index rows are small, but what they name is not: a task for each block's worth of records
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 0) // BLOCK_BYTES) + 1
    return (placed.repartition(tasks, "file", "block").sortWithinPartitions("file", "offset")
            .select("file", "offset", "length").mapInPandas(read, RECORD_SCHEMA)
            .withColumns({c: F.col(c).cast("long") for c in ("id", "refers_to")}))


def archive_folder(spark) -> str:
    """A new folder for archives under the shared folder."""
    return f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"

