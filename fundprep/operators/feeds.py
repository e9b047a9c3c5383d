"""Per-feed formats applied to a mixed feed.

Each quote row is parsed with its own feed's grouping characters, decimal
mark and time pattern. When the format table is small (the normal case: one
row per vendor feed) it is compiled into a ``CASE feed_id WHEN ...``
expression with literal formats, so there is no join at all and every regex
and pattern is constant-folded. A format table beyond the literal bound is
joined instead (broadcast after a size check, else a shuffle join) and the
formats are read per row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundprep.operators.lookup import LITERAL_LIMIT, bounded_rows

FORMAT_FIELDS = ("feed_name", "group_chars", "decimal_mark", "ts_pattern", "charset", "priority")


@dataclass(frozen=True)
class FeedFormat:
    feed_id: Any
    feed_name: Any
    group_chars: Any
    decimal_mark: Any
    ts_pattern: Any
    charset: Any
    priority: Any


class FeedFormats:
    """The format table of all feeds, compiled when it is small."""

    def __init__(self, table: DataFrame, limit: int = LITERAL_LIMIT):
        self.table = table
        rows = bounded_rows(table.select("feed_id", *FORMAT_FIELDS), limit)
        self.formats = None if rows is None else [FeedFormat(**r.asDict()) for r in rows]

    @property
    def compiled(self) -> bool:
        return self.formats is not None

    def prepare(self, df: DataFrame, feed_col: str = "feed_id") -> DataFrame:
        """Attach per-row formats if the table is too large to compile."""
        if self.compiled:
            return df
        fmt = self.table.select(
            F.col("feed_id").alias("_ff_feed_id"),
            *[F.col(c).alias(f"_ff_{c}") for c in FORMAT_FIELDS],
        )
        return df.join(fmt, df[feed_col] == fmt["_ff_feed_id"], "left").drop("_ff_feed_id")

    def per_feed(self, fn: Callable[[FeedFormat], Column], feed_col: str = "feed_id",
                 ) -> Column:
        """``fn`` evaluated with the row's feed format; NULL for unknown feeds."""
        if self.compiled:
            feed = F.col(feed_col)
            expr = None
            for f in self.formats:
                cond = feed == F.lit(f.feed_id)
                expr = F.when(cond, fn(f)) if expr is None else expr.when(cond, fn(f))
            return expr if expr is not None else F.lit(None)
        cols = FeedFormat(F.col(feed_col), *[F.col(f"_ff_{c}") for c in FORMAT_FIELDS])
        return fn(cols)

    def finish(self, df: DataFrame) -> DataFrame:
        return df if self.compiled else df.drop(*[f"_ff_{c}" for c in FORMAT_FIELDS])

    def with_priority(self, df: DataFrame, out: str = "priority",
                      feed_col: str = "feed_id") -> DataFrame:
        """Add each row's feed priority (higher wins)."""
        if self.compiled:
            return df.withColumn(out, self.per_feed(lambda f: F.lit(f.priority), feed_col))
        pri = self.table.select(F.col("feed_id").alias("_fp_feed"),
                                F.col("priority").alias(out))
        return df.join(pri, df[feed_col] == pri["_fp_feed"], "left").drop("_fp_feed")

    def with_name(self, df: DataFrame, out: str = "feed_name",
                  feed_col: str = "feed_id") -> DataFrame:
        """Add each row's feed name, NULL for unknown feeds."""
        if self.compiled:
            return df.withColumn(out, self.per_feed(lambda f: F.lit(f.feed_name), feed_col))
        names = self.table.select(F.col("feed_id").alias("_fn_feed"),
                                  F.col("feed_name").alias(out))
        return df.join(names, df[feed_col] == names["_fn_feed"], "left").drop("_fn_feed")
