"""Landing-area files: type and encoding audits and raw CSV reads.

File bytes are only ever read on executors; the driver lists paths and sizes, as
Spark's own file index does. The listing is needed because Spark's readers skip
empty files, and all files and folders whose name begins with ``_`` or ``.``. A
landing area may hold such files, so executors open these by their path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fundprep.workspace import fresh_dir

ACCEPTED_TYPES = ("csv",)
ACCEPTED_ENCODINGS = ("ascii", "utf-8")
NUL = bytearray(b"\x00")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(p)


def qualified(spark: SparkSession, path: str) -> str:
    return _fs(spark, path)[1].toString()


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (recursively), empty files included:
    ``file_path`` relative to ``root``, ``uri`` and ``size_bytes``."""
    fs, qroot = _fs(spark, root)
    prefix = qroot.toUri().getPath().rstrip("/") + "/"
    rows = []
    it = fs.listFiles(qroot, True)
    while it.hasNext():
        st = it.next()
        local = st.getPath().toUri().getPath()
        rel = local[len(prefix):] if local.startswith(prefix) else local
        rows.append((rel, st.getPath().toString(), st.getLen()))
    return spark.createDataFrame(rows, "file_path string, uri string, size_bytes bigint")


def skipped_by_readers(file_path: Column) -> Column:
    """Whether Spark's readers may leave a file out for its name or a folder's."""
    return file_path.rlike(r"(\A|/)[_.]|\._COPYING_\z")


def contents_by_path(files: DataFrame) -> DataFrame:
    """``(file_path, content)`` of the listed ``files`` (file_path, uri), opened
    one by one on executors."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, uri in zip(batch["file_path"], batch["uri"].to_pylist()):
                store, path = re.fullmatch(r"(?s)([^:/]+:(?://[^/]*)?)(/.*)", uri).groups()
                system = LocalFileSystem() if store in ("file:", "file://") else FileSystem.from_uri(f"{store}/")[0]
                with system.open_input_stream(path, compression=None) as stream:
                    yield pa.RecordBatch.from_arrays([pa.array([name.as_py()]), pa.array([stream.read()], pa.binary())],
                                                     ["file_path", "content"])

    return files.select("file_path", "uri").mapInArrow(read, "file_path string, content binary")


def all_contents(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """``(file_path, content)`` of the listed ``files`` under ``root``, whatever
    their names."""
    skipped = skipped_by_readers(F.col("file_path"))
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(qualified(spark, root))
             .select(F.col("path").alias("uri"), "content"))
    return files.filter(~skipped).join(found, "uri").select("file_path", "content").unionByName(
        contents_by_path(files.filter(skipped)))


def file_type(name: Column) -> Column:
    """Text after the last dot of a file name (case kept); NULL without a
    dot, empty if the name ends with a dot."""
    return F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1))


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def encoding(content: Column) -> Column:
    """Encoding judged from the bytes: a UTF-8 or UTF-16 byte-order mark,
    NUL bytes, pure ASCII, valid UTF-8, else ``other``."""
    head3 = F.hex(F.substring(content, 1, 3))
    head2 = F.hex(F.substring(content, 1, 2))
    ascii_only = F.decode(content, "ISO-8859-1").rlike(r"\A[\x00-\x7F]*\z")
    return (F.when(head3 == "EFBBBF", F.lit("utf-8-sig"))
            .when(head2.isin("FFFE", "FEFF"), F.lit("utf-16"))
            .when(F.contains(content, F.lit(NUL)), F.lit("other"))
            .when(ascii_only, F.lit("ascii"))
            .when(F.is_valid_utf8(content.cast("string")), F.lit("utf-8"))
            .otherwise(F.lit("other")))


def audit_files(spark: SparkSession, root: str, accepted_types: Sequence[str] = ACCEPTED_TYPES,
                accepted_encodings: Sequence[str] = ACCEPTED_ENCODINGS) -> DataFrame:
    """One row per file under ``root``: ``file_path``, ``file_type``,
    ``encoding``, ``size_bytes``, ``accepted`` and ``reason`` (why it was
    refused, NULL if accepted)."""
    listing = list_files(spark, root)
    skipped = skipped_by_readers(F.col("file_path"))
    contents = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .load(qualified(spark, root))
                .select(F.col("path").alias("uri"), encoding(F.col("content")).alias("_enc")))
    by_path = contents_by_path(listing.filter(skipped)).select("file_path", encoding(F.col("content")).alias("_enc"))
    df = (listing.filter(~skipped).join(contents, "uri", "left")
          .unionByName(listing.filter(skipped).join(by_path, "file_path", "left")))
    enc = F.when(F.col("size_bytes") == 0, F.lit("ascii")).otherwise(F.col("_enc"))
    df = df.select("file_path", "uri", file_type(base_name(F.col("file_path"))).alias("file_type"),
                   enc.alias("encoding"), "size_bytes")
    type_ok = F.coalesce(F.col("file_type").isin(list(accepted_types)), F.lit(False))
    enc_ok = F.coalesce(F.col("encoding").isin(list(accepted_encodings)), F.lit(False))
    reason = (F.when(~type_ok, F.concat(F.lit("type "), F.coalesce("file_type", F.lit("none"))))
              .when(~enc_ok, F.concat(F.lit("encoding "), F.coalesce("encoding",
                                                                      F.lit("unknown")))))
    return df.withColumn("accepted", type_ok & enc_ok).withColumn("reason", reason)


def raw_schema(width: int) -> StructType:
    return StructType([StructField(f"_c{i}", StringType(), True) for i in range(width)])


CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "encoding": "UTF-8"}


def raw_fields(width: int) -> list[Column]:
    return [F.nullif(F.col(f"_c{i}"), F.lit("")).alias(f"_c{i}") for i in range(width)]


def read_csv_raw(spark: SparkSession, paths: Sequence[str] | str, width: int,
                 **options: str) -> DataFrame:
    """Headerless comma-separated files as ``width`` text columns named
    ``_c0`` .. by position; no inference, nothing trimmed or typed. Quoted
    fields may hold commas, quotes (doubled) and line breaks. An empty field
    is NULL; missing trailing fields are NULL. ``file_path`` is the source
    file's URI."""
    df = spark.read.schema(raw_schema(width)).options(**CSV_OPTIONS | options).csv(
        list(paths) if not isinstance(paths, str) else paths)
    return df.select(F.col("_metadata.file_path").alias("file_path"), *raw_fields(width))


def csv_records(contents: DataFrame, width: int) -> DataFrame:
    """Like ``read_csv_raw``, for the given ``contents`` (file_path, content) in
    UTF-8. They are written once, as one file each in a folder that carries the
    name, for Spark's own reader to parse."""
    spark = contents.sparkSession
    folder = fresh_dir(spark, "csv_contents")
    (contents.select("file_path", F.col("content").cast("string").alias("value"))
     .write.partitionBy("file_path").option("maxRecordsPerFile", 1).text(folder))
    schema = raw_schema(width).add("file_path", StringType())
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(folder).select("file_path", *raw_fields(width))


class NoAcceptedFiles(RuntimeError):
    """No landed file passed the type and encoding audit."""


def gated_ingest(spark: SparkSession, root: str, width: int,
                 audit_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Audit every file under ``root`` and read the accepted ones as raw
    text. Returns ``(audit, loaded)``; ``loaded.file_path`` is relative to
    ``root``. Fails if no file is accepted."""
    audit = audit_files(spark, root)
    if audit_dir:
        audit.drop("uri").write.parquet(audit_dir)
        audit = spark.read.parquet(audit_dir).join(
            audit.select("file_path", "uri"), "file_path")
    if not audit.filter("accepted").limit(1).count():
        raise NoAcceptedFiles(f"no file under {root} is csv in ASCII or UTF-8")
    accepted, skipped = audit.filter("accepted AND size_bytes > 0"), skipped_by_readers(F.col("file_path"))
    loaded = spark.createDataFrame([], raw_schema(width)).select(F.lit(None).cast("string").alias("file_path"), "*")
    uris = [r["uri"] for r in accepted.filter(~skipped).select("uri").collect()]
    if uris:
        prefix = _fs(spark, root)[1].toUri().getPath().rstrip("/") + "/"
        path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
        loaded = read_csv_raw(spark, [re.sub(r"([\\\[\]{}*?])", r"\\\1", uri) for uri in uris], width).withColumn(
            "file_path", F.substring_index(path, prefix, -1))
    if not accepted.filter(skipped).isEmpty():
        loaded = loaded.unionByName(csv_records(contents_by_path(accepted.filter(skipped)), width))
    return audit, loaded
