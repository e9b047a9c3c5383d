"""Reading corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundprep.sources.tables import table_path
from fundprep.workspace import fresh_dir


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One corpus table (documents, pages, benchmark, ...) of folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def kept(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before, and every reader sees the same rows. Spark holds some thousand
    rows of a file at once, so very large rows need a limit of ``rows_per_file``."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
