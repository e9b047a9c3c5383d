"""Streaming audit of a landing area: each new file is audited once.

The file stream source records every file it has handed to a micro-batch in
the query's checkpoint, so a restart picks up only files it has not seen.
Results are upserted by file path, so a replayed batch changes nothing.
The stream source skips empty files and names that begin with ``_`` or ``.``;
each micro-batch therefore also sweeps the listing for such files not yet
audited, and so does the end of a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundprep.operators.tables import latest_per_key, read_current, upsert_versioned
from fundprep.sources import files

AUDIT_COLUMNS = ["file_path", "file_type", "encoding", "accepted"]


def _audited(df: DataFrame) -> DataFrame:
    type_ok = F.coalesce(F.col("file_type") == "csv", F.lit(False))
    enc_ok = F.coalesce(F.col("encoding").isin(list(files.ACCEPTED_ENCODINGS)), F.lit(False))
    return df.withColumn("accepted", type_ok & enc_ok).withColumn(
        "_seen", F.current_timestamp())


def skipped_files(spark: SparkSession, root: str, table_dir: str) -> DataFrame:
    """The files under ``root`` that the stream source doesn't deliver and that
    ``table_dir`` doesn't have."""
    listing = files.list_files(spark, root)
    listing = listing.filter((F.col("size_bytes") == 0) | files.skipped_by_readers(F.col("file_path")))
    current = read_current(spark, table_dir)
    if current is not None:
        listing = listing.join(current.select("file_path"), "file_path", "left_anti")
    return files.contents_by_path(listing).select(
        "file_path", files.encoding(F.col("content")).alias("encoding"),
        files.file_type(files.base_name(F.col("file_path"))).alias("file_type"))


def store(spark: SparkSession, rows: DataFrame, table_dir: str) -> None:
    upsert_versioned(spark, latest_per_key(_audited(rows), ["file_path"], ["_seen"]), table_dir, ["file_path"], ["_seen"])


def run_landing_audit(spark: SparkSession, root: str, table_dir: str, checkpoint: str) -> None:
    """Audit all files that have landed since the last run, whatever their names."""
    start_landing_audit(spark, root, table_dir, checkpoint).awaitTermination()
    rest = skipped_files(spark, root, table_dir)
    if not rest.isEmpty():
        store(spark, rest, table_dir)


def start_landing_audit(spark: SparkSession, root: str, table_dir: str, checkpoint: str,
                        ) -> StreamingQuery:
    qroot = files.qualified(spark, root)
    prefix = files._fs(spark, root)[1].toUri().getPath().rstrip("/") + "/"
    stream = (spark.readStream.format("binaryFile")
              .schema("path string, modificationTime timestamp, length bigint, content binary")
              .option("recursiveFileLookup", "true").load(qroot))
    audited = stream.select(
        F.substring_index(F.col("path"), prefix, -1).alias("file_path"),
        files.encoding(F.col("content")).alias("encoding"))
    audited = audited.withColumn("file_type",
                                 files.file_type(files.base_name(F.col("file_path"))))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[c for c in AUDIT_COLUMNS if c != "accepted"])
        rest = skipped_files(batch.sparkSession, root, table_dir)
        store(batch.sparkSession, rows.unionByName(rest.select(*rows.columns)), table_dir)

    return (audited.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def landing_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_current(spark, table_dir).select(*AUDIT_COLUMNS)
