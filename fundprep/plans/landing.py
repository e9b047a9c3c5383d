"""The load run over a landing area: audit every landed file by type and
encoding, refuse what is not UTF-8 or ASCII CSV (with the reason), read the
rest as raw positional text and parse the fund code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundprep.functions import numbers as N
from fundprep.functions.recode import recode_from_table
from fundprep.functions.text import title_fold
from fundprep.operators.recipe import Recipe, Step, column_step, run_recipes
from fundprep.operators.tables import next_version, write_table
from fundprep.sources import files
from fundprep.sources.recovery import recovered_records
from fundprep.sources.tables import FUND_SHEET_COLUMNS, FUND_SHEET_WIDTH
from fundprep.workspace import fresh_dir


def file_type_audit(spark: SparkSession, root: str) -> DataFrame:
    return files.audit_files(spark, root).select("file_path", "file_type", "size_bytes")


def file_encoding_audit(spark: SparkSession, root: str) -> DataFrame:
    return files.audit_files(spark, root).select("file_path", "encoding")


def csv_gated_ingest(spark: SparkSession, root: str, audit_dir: str | None = None,
                     ) -> DataFrame:
    """Records of the accepted files as ``file_path`` and the 118 raw fields."""
    _, loaded = files.gated_ingest(spark, root, FUND_SHEET_WIDTH, audit_dir)
    return loaded.select("file_path", F.array(*FUND_SHEET_COLUMNS).alias("fields"))


def fund_sheet_load(spark: SparkSession, root: str, out_dir: str, recipes: Sequence[Recipe] = ()) -> DataFrame:
    """The load run: audit (written to ``out_dir/audit``), load accepted
    fund-sheet CSV as raw text, add ``_t0`` (the code as decimal(10,4) with
    apostrophe grouping) and write the loaded table to ``out_dir/loaded``. The
    steps of ``recipes`` run first; columns that they add come last."""
    _, loaded = files.gated_ingest(spark, root, FUND_SHEET_WIDTH, f"{out_dir}/audit")
    given = loaded.columns
    if recipes:
        loaded = run_recipes(loaded, recipes)
    added = [c for c in loaded.columns if c not in given]
    loaded = loaded.withColumn("_t0", N.parse_decimal("_c0", 10, 4, "'", ".")).select(*given, "_t0", *added)
    table = write_table(loaded, f"{out_dir}/loaded")
    return table.select("file_path", F.array(*FUND_SHEET_COLUMNS).alias("fields"), "_t0", *added)


def recover_refused(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Read the fund sheets in files that the load run into ``out_dir`` refused, such
    as UTF-16, Latin-1, gzip or JSON, and append them to its loaded table. Files that
    can't be read as a whole stay refused and are listed with the reason in
    a new folder under ``out_dir/refused``. Files already loaded are left out, so a repeated recovery
    adds nothing. Returns the recovered records."""
    loaded = f"{out_dir}/loaded"
    known = spark.read.parquet(loaded)
    refused = (files.audit_files(spark, root).filter("NOT accepted AND size_bytes > 0")
               .join(known.select("file_path").distinct(), "file_path", "left_anti"))
    found = write_table(recovered_records(files.all_contents(spark, root, refused), FUND_SHEET_WIDTH),
                        fresh_dir(spark, "recovered_files"))
    found.filter("refusal IS NOT NULL").select("file_path", "refusal").write.parquet(next_version(spark, f"{out_dir}/refused"))
    cells = [F.col("fields")[i].alias(c) for i, c in enumerate(FUND_SHEET_COLUMNS)]
    records = found.filter("refusal IS NULL").select("file_path", *cells, "fields").withColumn(
        "_t0", N.parse_decimal("_c0", 10, 4, "'", "."))
    records.select("file_path", *FUND_SHEET_COLUMNS, "_t0").write.mode("append").parquet(loaded)
    return records.select("file_path", "fields", "_t0")


def naming_recipe(maps: DataFrame) -> Recipe:
    """Steps for a load run: fund codes without outer spaces, folded names, and
    styles by their dictionary."""
    return Recipe([
        column_step("code spaces", "_c0", lambda: F.trim("_c0"), input_col="_c0"),
        column_step("name", "name", lambda cap_length: title_fold("_c1", cap_length), input_col="_c1", cap_length=3),
        Step("style", lambda df: recode_from_table(df, "_c6", "style", maps, "style", "null"), input_col="_c6", output_col="style"),
    ])


def csv_raw_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the CSV files under ``folder`` as its 118 raw fields."""
    df = files.read_csv_raw(spark, folder, FUND_SHEET_WIDTH)
    return df.select(F.array(*FUND_SHEET_COLUMNS).alias("fields"))
