"""Measure once, then project: decimal shapes and column types from data.

Measuring any number of columns is a single aggregate. Several columns are
first unpivoted into ``(column_name, value)`` cells; the partial aggregate
then reduces every task to one row per column before the shuffle, so the
cost is one scan whatever the column count, and the measured shapes come
back as a small distributed table (one row per column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundprep.functions import numbers as N
from fundprep.functions.dates import iso_date


def cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every cell of ``columns``, NULLs kept, and
    one more NULL per column, so that a table without rows has every column."""
    names = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"),
        F.lit(None).cast("string").alias("value"))
    return df.select([F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value").union(names)


def shape_type_name(max_int: Column, max_frac: Column) -> Column:
    """``decimal(p,s)`` from digit maxima; ``decimal(10,0)`` without data;
    a precision above 38 fails the job with a clear message."""
    p = F.coalesce(max_int, F.lit(0)) + F.coalesce(max_frac, F.lit(0))
    s = F.coalesce(max_frac, F.lit(0))
    name = F.concat(F.lit("decimal("), F.greatest(p, F.lit(1)).cast("string"), F.lit(","),
                    s.cast("string"), F.lit(")"))
    return (F.when(max_int.isNull() & max_frac.isNull(), F.lit("decimal(10,0)"))
            .when(p > N.MAX_PRECISION,
                  F.raise_error(F.concat(F.lit("measured decimal precision "), p.cast("string"),
                                         F.lit(" exceeds 38"))))
            .otherwise(name))


def measure_shape(df: DataFrame, normalized: str | Column) -> tuple[int, int, int]:
    """``(precision, scale, n_values)`` of a normalized number column: one
    aggregate, one row back."""
    c = F.col(normalized) if isinstance(normalized, str) else normalized
    row = df.agg(F.max(N.int_digits(c)).alias("i"), F.max(N.frac_digits(c)).alias("f"),
                 F.count(c).alias("n")).first()
    p, s = N.shape_from_digits(row["i"], row["f"])
    return p, s, row["n"]


def decimal_shapes(df: DataFrame, columns: Sequence[str], signed: bool = True) -> DataFrame:
    """Fitted decimal type of every column in one pass: ``column_name``,
    ``type_name``, ``n_values`` (non-NULL inputs) and ``n_parsed``."""
    c = cells(df, columns)
    norm = N.unsigned_part(N.normalize_signed("value")) if signed \
        else N.normalize_number("value")
    c = c.withColumn("_norm", norm)
    agg = c.groupBy("column_name").agg(
        F.max(N.int_digits("_norm")).alias("_max_int"),
        F.max(N.frac_digits("_norm")).alias("_max_frac"),
        F.count("value").alias("n_values"),
        F.count("_norm").alias("n_parsed"))
    return agg.select("column_name",
                      shape_type_name(F.col("_max_int"), F.col("_max_frac")).alias("type_name"),
                      "n_values", "n_parsed")


def column_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A type for every text column from its non-NULL values: a decimal if
    every one is signed numeric text, else a date if every one is a valid
    ``yyyy-MM-dd`` date, else (or with no values) a string."""
    c = cells(df, columns)
    norm = N.normalize_signed("value")
    c = c.select("column_name", "value", N.unsigned_part(norm).alias("_norm"),
                 iso_date("value").alias("_date"))
    agg = c.groupBy("column_name").agg(
        F.count("value").alias("n_non_null"),
        F.count("_norm").alias("_n_num"),
        F.count("_date").alias("_n_date"),
        F.max(N.int_digits("_norm")).alias("_max_int"),
        F.max(N.frac_digits("_norm")).alias("_max_frac"))
    n = F.col("n_non_null")
    type_name = (F.when(n == 0, F.lit("string"))
                 .when(F.col("_n_num") == n,
                       shape_type_name(F.col("_max_int"), F.col("_max_frac")))
                 .when(F.col("_n_date") == n, F.lit("date"))
                 .otherwise(F.lit("string")))
    return agg.select("column_name", type_name.alias("type_name"), "n_non_null")


def typed_projection(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast every column to its fitted type in one ``select``; a value that
    does not fit becomes NULL."""
    exprs = []
    for name in df.columns:
        t = types.get(name, "string")
        if t.startswith("decimal"):
            exprs.append(N.normalize_signed(name).try_cast(t).alias(name))
        elif t == "date":
            exprs.append(iso_date(name).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(exprs)
