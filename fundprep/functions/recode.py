"""Whole-value recoding through a dictionary.

Two forms with one meaning: a literal ``map`` expression for small
dictionaries (no join at all), and a null-safe left join for lookups that are
too large to inline. A NULL input is an ordinary key: it matches only an
entry whose key is NULL. Spark maps cannot hold a NULL key, so that entry is
kept apart and handled by an ``isNull`` branch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundprep.functions.numbers import ColumnOrStr, _col
from fundprep.operators.lookup import LITERAL_LIMIT, bounded_rows

ON_MISSING = ("error", "null", "keep")


def _missing(c: Column, on_missing: str) -> Column:
    if on_missing == "error":
        shown = F.coalesce(F.concat(F.lit("'"), c, F.lit("'")), F.lit("NULL"))
        return F.raise_error(F.concat(F.lit("value_map: unmapped value "), shown))
    if on_missing == "null":
        return F.lit(None).cast("string")
    if on_missing == "keep":
        return c
    raise ValueError(f"on_missing must be one of {ON_MISSING}, got {on_missing!r}")


def recode(col: ColumnOrStr, mapping: Mapping[str | None, str | None],
           on_missing: str = "error", null_entry: bool = True) -> Column:
    """Recode whole values through ``mapping`` (case and spaces count).

    ``on_missing`` decides what an unmapped value gives: ``"error"`` fails
    the job naming the value, ``"null"`` gives NULL, ``"keep"`` keeps the
    input. With ``null_entry=False`` a NULL input stays NULL instead of
    using the dictionary's NULL entry.
    """
    if mapping is None:
        raise ValueError("a mapping is required")
    c = _col(col)
    missing = _missing(c, on_missing)
    pairs = {k: v for k, v in mapping.items() if k is not None}
    if pairs:
        m = F.create_map(*[x for k, v in sorted(pairs.items())
                           for x in (F.lit(k), F.lit(v).cast("string"))])
        hit = F.when(F.map_contains_key(m, c), F.element_at(m, c)).otherwise(missing)
    else:
        hit = missing
    if not null_entry:
        on_null = F.lit(None).cast("string")
    elif None in mapping:
        on_null = F.lit(mapping[None]).cast("string")
    else:
        on_null = missing
    return F.when(c.isNull(), on_null).otherwise(hit)


def mapping_from_table(table: DataFrame, map_name: str, limit: int = LITERAL_LIMIT,
                       ) -> dict[str | None, str | None] | None:
    """The entries of one dictionary of a ``(map_name, from_value,
    to_value)`` table, or None if it has more than ``limit`` entries."""
    rows = bounded_rows(
        table.filter(F.col("map_name") == map_name)
        .select("from_value", "to_value").distinct(),
        limit,
    )
    if rows is None:
        return None
    return {r["from_value"]: r["to_value"] for r in rows}


def recode_join(df: DataFrame, col: str, out: str, lookup: DataFrame,
                on_missing: str = "keep", key: str = "from_value",
                value: str = "to_value") -> DataFrame:
    """Recode ``col`` into ``out`` through a lookup table by a null-safe left
    join. Every input row appears exactly once: the lookup is reduced to one
    row per key before the join."""
    entries = (lookup.select(F.col(key).alias("_lk_key"), F.col(value).alias("_lk_val"))
               .dropDuplicates(["_lk_key"]))
    entries = entries.withColumn("_lk_hit", F.lit(True))
    joined = df.join(entries, df[col].eqNullSafe(entries["_lk_key"]), "left")
    fallback = _missing(F.col(col), on_missing)
    return (joined
            .withColumn(out, F.when(F.col("_lk_hit"), F.col("_lk_val")).otherwise(fallback))
            .drop("_lk_key", "_lk_val", "_lk_hit"))


def recode_from_table(df: DataFrame, col: str, out: str, table: DataFrame, map_name: str,
                      on_missing: str = "null") -> DataFrame:
    """Recode through one dictionary of a code-map table: inlined as a literal
    map when it is small, joined otherwise."""
    mapping = mapping_from_table(table, map_name)
    if mapping is not None:
        return df.withColumn(out, recode(col, mapping, on_missing))
    entries = table.filter(F.col("map_name") == map_name)
    return recode_join(df, col, out, entries, on_missing)
