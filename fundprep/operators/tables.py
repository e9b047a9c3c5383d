"""Table-level operators: latest row per key, and upserts into a written
table.

The written tables are plain Parquet folders. An upsert never rewrites the
folder it reads: it merges the current version with the new rows and writes
the next version beside it, so a failed run leaves the last good version in
place and a rerun with the same input writes the same rows again. Large tables
are kept by month: a version then holds only the months that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION_PREFIX = "v="
MONTH = "month"


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (compared left to
    right). A ``row_number() == 1`` filter lets Spark insert a partial
    group limit before the shuffle, so at most one row per key and task
    crosses the network."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def computed_once(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with ``columns`` computed once for each row, also where a later
    filter is on them. Spark moves filters below a projection, which repeats its
    expressions in the filter, but not below a generator."""
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, F.inline(F.array(F.struct(*columns)))).select(*df.columns)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def versions(spark: SparkSession, table_dir: str, committed: bool = True) -> list[int]:
    """Versions of a versioned table, oldest first: the committed ones, or
    also those whose write broke off."""
    fs, root = _jvm_fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and (not committed or fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            found.append(int(name[len(VERSION_PREFIX):]))
    return sorted(found)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    found = versions(spark, table_dir)
    if not found:
        return None
    return spark.read.parquet(version_path(table_dir, found[-1]))


def upsert_versioned(spark: SparkSession, rows: DataFrame, table_dir: str,
                     keys: list[str], order: list[str]) -> DataFrame:
    """Merge ``rows`` into the table at ``table_dir`` by ``keys``: the row
    greatest by ``order`` wins, so a late row replaces the stored one only
    if it is later by that order. Returns the new version, read back. What a
    broken-off write left behind is neither read nor touched."""
    current = read_current(spark, table_dir)
    merged = rows if current is None else current.unionByName(rows.select(*current.columns))
    return write_table(latest_per_key(merged, keys, order), next_version(spark, table_dir))


def next_version(spark: SparkSession, table_dir: str) -> str:
    """The folder for a table's next version, past those whose write broke off."""
    return version_path(table_dir, max(versions(spark, table_dir, committed=False), default=0) + 1)


def month_folders(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The newest complete folder of every month (as yyyyMM) of a table."""
    return {month: folders[-1] for month, folders in month_versions(spark, table_dir).items()}


def month_versions(spark: SparkSession, table_dir: str) -> dict[int, list[str]]:
    """All complete folders of every month of a table, oldest first: one for each
    upsert that had rows for it."""
    found: dict[int, list[str]] = {}
    for version in versions(spark, table_dir):
        fs, path = _jvm_fs(spark, version_path(table_dir, version))
        for status in fs.listStatus(path):
            name, _, month = status.getPath().getName().partition("=")
            if name == MONTH:
                found.setdefault(int(month), []).append(status.getPath().toString())
    return found


def read_months(spark: SparkSession, table_dir: str, schema: str, months: set[int] | None = None) -> DataFrame:
    """A table kept by month: all of it, or the given months."""
    folders = [folder for month, folder in month_folders(spark, table_dir).items() if months is None or month in months]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert_months(spark: SparkSession, rows: DataFrame, table_dir: str, schema: str, keys: list[str],
                  order: list[str], time: str) -> None:
    """Like ``upsert_versioned``, for a table kept by the month of ``time``,
    which is one of ``keys`` (rows without it share a month 0). Only months that
    ``rows`` have are read and written. ``rows`` are read twice, so they should
    come from files."""
    month = F.coalesce(F.year(time) * 100 + F.month(time), F.lit(0))
    touched = {r[0] for r in rows.select(month).distinct().collect()}
    merged = read_months(spark, table_dir, schema, touched)
    merged = latest_per_key(merged.unionByName(rows.select(*merged.columns)), keys, order)
    (merged.withColumn(MONTH, month).hint("rebalance", F.col(MONTH)).write.partitionBy(MONTH)
     .parquet(next_version(spark, table_dir)))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and continue from the written copy, which
    also cuts the lineage for later stages."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
