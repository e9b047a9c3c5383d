"""Automatic correction of the whole fund sheet table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundprep.functions import numbers as N
from fundprep.functions.dates import iso_date
from fundprep.operators.correction import fill_columns
from fundprep.operators.tables import write_table
from fundprep.plans import funds as FS
from fundprep.workspace import fresh_dir

NUMBERS = [c for c in FS.NUMERIC_COLUMNS if c != "_c0"]
CATEGORIES = {"_c6": "style", "_c7": "size", "_c8": "currency"}


def repaired_number(col: str) -> Column:
    """A number with apostrophes deleted and a comma read as a point."""
    return N.parse_signed_double(F.translate(F.col(col), ",'", "."))


def correct_sheets(sheets: DataFrame, maps: DataFrame, statistics: Mapping[str, str] | None = None) -> DataFrame:
    """Every sheet row with its numbers, inception date, style, size and currency
    repaired, or filled where they can't be. Codes, names and descriptions are
    never filled. ``statistics`` chooses what a column is filled with, by its name
    in the sheet; otherwise numbers and dates get the median, categories the most
    frequent value."""
    for column, name in CATEGORIES.items():
        known = maps.filter(F.col("from_value").isNotNull())
        sheets = FS.recode_from_table(sheets, column, f"_{name}", known, name, "null")
    values = {"_c3": iso_date("_c3")} | {c: F.col(f"_{name}") for c, name in CATEGORIES.items()} \
        | {c: repaired_number(c) for c in NUMBERS}
    values = dict(sorted(values.items(), key=lambda item: int(item[0][2:])))
    chosen = {c: "median" for c in NUMBERS} | {"_c3": "lower_median"} | dict.fromkeys(CATEGORIES, "mode")
    return fill_columns(sheets, values, chosen | dict(statistics or {}), "_c0")


def fund_sheet_correction_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the corrected table; returns it with all numbers in one array."""
    corrected = correct_sheets(FS.sheets(spark, base), FS.code_maps(spark, base))
    table = write_table(corrected, fresh_dir(spark, "corrected_fund_sheets"))
    return table.select("_c0", F.col("_c3").alias("inception"), *[F.col(c).alias(n) for c, n in CATEGORIES.items()],
                        F.array(*NUMBERS).alias("numbers"), "filled")
