"""Filling missing values of many columns with a statistic of each column.

Statistics are exact. One pass counts how often each value occurs in each column;
everything after that works on different values, not rows. Medians, means and most
frequent values all come from the same counts, so any mix costs one scan.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``median`` is the mean of the middle two values if their number is even,
#: ``lower_median`` the smaller of them. ``mode`` is the most frequent value, the
#: smallest of several. Texts only have a mode; dates have any but ``mean``.
STATISTICS = ("mean", "median", "lower_median", "mode")
EPOCH = datetime.date(1970, 1, 1)


def column_statistics(df: DataFrame, values: Mapping[str, Column], statistics: Mapping[str, str]) -> dict[str, object]:
    """The chosen statistic of every column in ``values`` (numbers, dates or
    texts), by name; None for a column without values."""
    unknown = set(statistics.values()) - set(STATISTICS)
    if unknown:
        raise ValueError(f"unknown statistics {sorted(unknown)}; choose from {STATISTICS}")
    names = list(values)
    types = {f.name: f.dataType.typeName() for f in df.select([c.alias(n) for n, c in values.items()]).schema}
    for name in names:
        if types[name] == "string" and statistics[name] != "mode" or types[name] == "date" and statistics[name] == "mean":
            raise ValueError(f"column {name} of type {types[name]} has no {statistics[name]}")

    def cell(i: int, name: str) -> Column:
        value = values[name]
        number = F.unix_date(value) if types[name] == "date" else value
        is_text = types[name] == "string"
        return F.struct(F.lit(i).alias("column"), (F.lit(None) if is_text else number).cast("double").alias("number"),
                        (value if is_text else F.lit(None)).cast("string").alias("text"))

    cells = df.select(F.explode(F.array(*[cell(i, n) for i, n in enumerate(names)])).alias("cell")).select("cell.*")
    counts = (cells.filter("number IS NOT NULL OR text IS NOT NULL")
              .groupBy("column", "number", "text").agg(F.count(F.lit(1)).alias("n")))
    column = Window.partitionBy("column")
    up_to = F.sum("n").over(column.orderBy("number", "text").rowsBetween(Window.unboundedPreceding, 0))
    places = counts.withColumns({"up_to": up_to, "total": F.sum("n").over(column)})
    found = places.groupBy("column").agg(
        (F.sum(F.col("number") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min(F.when(2 * F.col("up_to") >= F.col("total"), F.col("number"))).alias("low"),
        F.min(F.when(2 * F.col("up_to") > F.col("total"), F.col("number"))).alias("high"),
        F.min(F.struct(-F.col("n"), "number", "text")).alias("mode"))
    out: dict[str, object] = dict.fromkeys(names)
    for row in found.collect():  # one row for each column
        name = names[row["column"]]
        value = {"mean": row["mean"], "lower_median": row["low"],
                 "median": row["low"] if types[name] == "date" else ((row["low"] or 0) + (row["high"] or 0)) / 2,
                 "mode": row["mode"]["text"] if types[name] == "string" else row["mode"]["number"]}[statistics[name]]
        out[name] = EPOCH + datetime.timedelta(days=int(value)) if types[name] == "date" else value
    return out


def fill_columns(df: DataFrame, values: Mapping[str, Column], statistics: Mapping[str, str], *keep: str) -> DataFrame:
    """The columns ``keep`` as they are, every column of ``values`` with NULLs
    replaced by its statistic, and ``filled``: the names of the replaced ones. A
    column without any value stays NULL."""
    found = column_statistics(df, values, statistics)
    types = {f.name: f.dataType for f in df.select([c.alias(n) for n, c in values.items()]).schema}
    fill = lambda n: F.lit(found[n]).cast(types[n])
    usable = [n for n in values if found[n] is not None]
    missing = F.array(*[F.when(values[n].isNull(), F.lit(n)) for n in usable]).cast("array<string>")
    return df.select(*keep, *[(F.coalesce(c, fill(n)) if n in usable else c).alias(n) for n, c in values.items()],
                     F.array_compact(missing).alias("filled"))
