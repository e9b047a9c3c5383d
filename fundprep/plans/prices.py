"""Correcting daily closes, and testing return estimates against what followed.

Feeds deliver prices of 0 and misread numbers. One such close makes two absurd
returns and a wrong portfolio value, so jobs that judge performance build on the
corrected closes. After the daily reduction a fund has one row per calendar day,
which bounds every window here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundprep.operators.tables import computed_once, write_table
from fundprep.plans import quotes as Q
from fundprep.workspace import fresh_dir

NEIGHBOURS = 5
ESTIMATE_DAYS = 20


def with_level(closes: DataFrame, n: int = NEIGHBOURS, keys: Sequence[str] = ("fund_code",)) -> DataFrame:
    """``closes`` with ``twice_level``: twice the median of the ``n`` nearest
    closes before and after each, without itself and without zeros. Doubling keeps
    the mean of two decimals exact. NULL without neighbours. ``keys`` tell the
    series of closes apart.

    One window over each series gives all neighbours, so that a task sorts its closes
    once and sorts nothing but them."""
    by_day = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY day)"
    beside = {f"_{side}_{i}": F.expr(f"{side}(nullif(close, 0), {i}) IGNORE NULLS {by_day}")
              for side in ("lag", "lead") for i in range(1, n + 1)}
    near = F.sort_array(F.array(*beside), asc=False)  # NULLs come last
    size = sum(F.col(c).isNotNull().cast("int") for c in beside)
    middle = lambda i: F.get("_near", F.floor(i / 2).cast("int"))
    return (closes.select("*", *[c.alias(name) for name, c in beside.items()])
            .select(*closes.columns, near.alias("_near"), size.alias("_size"))
            .withColumn("twice_level", F.when(F.col("_size") > 0, middle(F.col("_size") - 1) + middle(F.col("_size"))))
            .drop("_near", "_size"))


def checked_closes(closes: DataFrame, keys: Sequence[str] = ("fund_code",)) -> DataFrame:
    """Every close with its ``level`` and the ``reason`` why it can't be right:
    ``zero``, or ``jump`` if it is more than half of its level away from it."""
    twice = F.col("twice_level")
    jump = F.abs(4 * F.col("close") - 2 * twice) > twice
    checked = with_level(closes, keys=keys).select(
        *keys, "day", "close", (twice.cast("double") / 2).alias("level"),
        F.when(F.col("close") == 0, F.lit("zero")).when(jump, F.lit("jump")).alias("reason"))
    return computed_once(checked, "level", "reason")


def corrected_closes(checked: DataFrame) -> DataFrame:
    """The closes with suspect ones replaced by their level, or left out where they
    have none."""
    close = F.when(F.col("reason").isNull(), F.col("close").cast("double")).otherwise(F.col("level"))
    return checked.withColumn("close", close).filter(F.col("close").isNotNull()).drop("level", "reason")


def stored_corrected_closes(spark: SparkSession, base: str) -> DataFrame:
    """The corrected closes, written once for jobs that read them several times."""
    return write_table(corrected_closes(checked_closes(Q.closes_from(spark, base))),
                       fresh_dir(spark, "corrected_closes"))


def price_correction_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the corrected closes; returns the suspect ones."""
    checked = write_table(checked_closes(Q.stored_closes(spark, base)), fresh_dir(spark, "checked_closes"))
    write_table(corrected_closes(checked), fresh_dir(spark, "corrected_closes"))
    return checked.filter(F.col("reason").isNotNull())


def tested_estimates(returns: DataFrame, n: int = ESTIMATE_DAYS) -> DataFrame:
    """``(fund_code, day, estimate, realised)``: the mean of each fund's last ``n``
    returns, the day's included, beside the mean of its next ``n``. Only days with
    both. The two frames share no row, so no estimate knows a later return."""
    by_day = Window.partitionBy("fund_code").orderBy("day")
    past, future = by_day.rowsBetween(1 - n, 0), by_day.rowsBetween(1, n)
    rows = F.count(F.lit(1))
    return (returns.select("fund_code", "day", F.avg("ret").over(past).alias("estimate"),
                           F.avg("ret").over(future).alias("realised"),
                           rows.over(past).alias("_past"), rows.over(future).alias("_future"))
            .filter((F.col("_past") == n) & (F.col("_future") == n)).drop("_past", "_future"))


def estimate_errors(tested: DataFrame) -> DataFrame:
    """Per fund, how far its estimates were from the returns that followed.
    ``rmse_zero`` is the error of always expecting 0."""
    root_mean_square = lambda error: F.sqrt(F.avg(error * error))
    error: Column = F.col("estimate") - F.col("realised")
    same_side = (F.col("estimate") > 0) == (F.col("realised") > 0)
    return tested.groupBy("fund_code").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"), F.avg(error).alias("bias"),
        root_mean_square(error).alias("rmse"), root_mean_square(F.col("realised")).alias("rmse_zero"),
        F.avg(same_side.cast("double")).alias("hit_rate"))


def return_estimate_backtest_job(spark: SparkSession, base: str) -> DataFrame:
    closes = corrected_closes(checked_closes(Q.closes_from(spark, base)))
    return estimate_errors(tested_estimates(Q.daily_returns(closes)))
