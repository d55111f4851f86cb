"""Uploaded CSV files and document corpora."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparesight.operators.batches import number_rows
from sparesight.session import materialize


def _empty_files(files: DataFrame) -> DataFrame:
    """``source_path`` of the files without a byte, which file scans leave out.

    Spark's own listing names them. It is compared with the scanned paths, so no content is read.
    """
    def plain(path: str) -> Column:
        return F.regexp_replace(path, "^([^:/]+):///", "$1:/").alias("source_path")
    listed = files.sparkSession.createDataFrame([(path,) for path in files.inputFiles()], "listed string")
    return listed.select(plain("listed")).join(files.select(plain("_metadata.file_path")), "source_path", "left_anti")


def uploaded_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` as ``batch_id, source_path, source_file``.

    Every file has a ``batch_id`` of its own; ids increase with the time of
    the upload, then with the path. They hold within the returned list only.
    The sort spreads over tasks, so any number of files can be listed.
    """
    found = spark.read.format("binaryFile").load(path)
    files = found.select(
        F.col("_metadata.file_path").alias("source_path"), F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"))
    empty = _empty_files(found).withColumn("source_file", F.regexp_extract("source_path", r"([^/]+)$", 1))
    return materialize(files.unionByName(empty, allowMissingColumns=True).orderBy("uploaded_at", "source_path")
                       .select(F.monotonically_increasing_id().alias("batch_id"), "source_path", "source_file"))


def read_batches(spark: SparkSession, path: str, columns: Mapping[str, str], schema: T.StructType,
                 encoding: str = "ISO-8859-1", files: DataFrame | None = None) -> DataFrame:
    """Read headed CSV files as ordered batches: ``batch_id, seq, source_file, ...``.

    ``columns`` maps each CSV header (such as ``Qty.``) to its column name in
    ``schema``; headers are checked against it. Each file is one batch, named
    as in ``files`` (default: :func:`uploaded_files`); ``seq`` is the
    zero-based row position in the file. Quoted cells may hold commas, line
    breaks and doubled quotes, so a file is read from its start by one task,
    row after row; different files are read in parallel. Empty cells are NULL.
    Where rows end in CR LF, a CR LF inside a cell is read as a plain line break.
    """
    csv_schema = T.StructType([T.StructField(header, schema[name].dataType, True)
                               for header, name in columns.items()])
    rows = (spark.read.option("header", True).option("encoding", encoding).option("enforceSchema", False)
            .option("multiLine", True).option("escape", '"').option("nullValue", "").schema(csv_schema).csv(path)
            .select(*[F.col(f"`{h}`").alias(n) for h, n in columns.items()],
                    F.col("_metadata.file_path").alias("source_path"),
                    F.monotonically_increasing_id().alias("_row")))
    named = rows.join(uploaded_files(spark, path) if files is None else files, "source_path")
    return (number_rows(materialize(named), ["batch_id"], "_row", name="seq", segment=F.shiftright("_row", 16))
            .select("batch_id", "seq", "source_file", *columns.values()))


def read_documents(spark: SparkSession, path: str, decoder: Callable[[bytes], str] | None = None,
                   glob: str = "*") -> DataFrame:
    """A corpus of document files as ``doc_id, file_name, received_at, text``.

    Without ``decoder`` files are read as UTF-8 text inside the JVM, bytes that
    are not UTF-8 replaced. A
    decoder (for example a PDF text extractor) runs in Python over Arrow
    batches of file contents; it returns the whole text of one file, or
    None when the file is unreadable. ``doc_id`` is a 64-bit hash of the
    file path, stable across runs. A file without a byte is a document too,
    with an empty content and no ``received_at``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    path = F.url_decode(F.replace("source_path", F.lit("+"), F.lit("%2B")))
    empty = _empty_files(files).select(path.alias("path"), F.lit(None).cast("timestamp").alias("modificationTime"),
                                       F.lit(b"").alias("content"))
    base = files.select("path", "modificationTime", "content").unionByName(empty).select(
        F.xxhash64("path").alias("doc_id"), F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("modificationTime").alias("received_at"), "content")
    if decoder is None:
        return base.select("doc_id", "file_name", "received_at", F.make_valid_utf8(F.col("content").cast("string")).alias("text"))

    out_schema = "doc_id long, file_name string, received_at timestamp, text string"

    def decode_batches(batches):
        for pdf in batches:
            pdf["text"] = [None if c is None else _safe(decoder, c) for c in pdf["content"]]
            yield pdf[["doc_id", "file_name", "received_at", "text"]]

    return base.mapInPandas(decode_batches, out_schema)


def _safe(decoder, content):
    try:
        return decoder(bytes(content))
    except Exception:
        return None
