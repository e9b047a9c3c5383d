"""What simple ways of weighting funds would have earned, month by month.

Every month's weights come from what was known before it. That concerns the
correction of prices too: a close near a month's end is judged by its neighbours up
to then, not by later ones. So each month has its own copy of a fund's last closes,
as many as its estimate depends on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundprep.operators.tables import write_table
from fundprep.plans import quotes as Q
from fundprep.plans.prices import ESTIMATE_DAYS, NEIGHBOURS, checked_closes, corrected_closes
from fundprep.workspace import fresh_dir

#: How many closes above 0 an estimate may depend on, besides the latest.
REACH = ESTIMATE_DAYS + NEIGHBOURS
SERIES = ["fund_code", "month"]


def following_month(day: str):
    return F.add_months(F.trunc(day, "month"), 1)


def known_closes(closes: DataFrame) -> DataFrame:
    """``(fund_code, month, day, close)``: for each month after one with a close, the
    fund's last closes before it, back to the first that its estimate depends on.

    Closes are numbered without zeros. The numbers of a month's closes span at most
    two blocks of REACH + 1, on which closes and months are joined."""
    by_day = Window.partitionBy("fund_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    numbered = closes.select("fund_code", "day", "close", F.sum((F.col("close") != 0).cast("int")).over(by_day).alias("number"))
    block = lambda number: F.floor(number / (REACH + 1))
    months = numbered.groupBy("fund_code", following_month("day").alias("month")).agg(F.max("number").alias("last"),
                                                                                     F.max("day").alias("last_day"))
    months = months.withColumn("block", F.explode(F.array(block(F.col("last")), block(F.col("last")) - 1)))
    return (numbered.withColumn("block", block(F.col("number"))).join(months, ["fund_code", "block"])
            .filter((F.col("day") <= F.col("last_day")) & (F.col("number") >= F.col("last") - REACH))
            .select(*SERIES, "day", "close"))


def estimates(known: DataFrame) -> DataFrame:
    """``(fund_code, month, mean, volatility)`` of the last returns before each
    month, for funds with enough of them."""
    corrected = corrected_closes(checked_closes(known, SERIES))
    by_day = Window.partitionBy(*SERIES).orderBy("day")
    returns = corrected.select(*SERIES, "day", (F.col("close") / F.lag("close").over(by_day) - 1).alias("ret"),
                               F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.desc("day"))).alias("back"))
    recent = returns.filter((F.col("back") <= ESTIMATE_DAYS) & F.col("ret").isNotNull())
    return (recent.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"), F.avg("ret").alias("mean"), F.stddev_samp("ret").alias("volatility"))
            .filter(F.col("n") == ESTIMATE_DAYS).drop("n"))


def strategy_weights(estimated: DataFrame) -> DataFrame:
    """``(strategy, month, fund_code, weight)``; a month's weights sum to 1. ``equal``
    takes all funds, ``low_risk`` weighs them by 1 / volatility, and ``trend`` takes
    those that rose."""
    shares = {"equal": F.lit(1.0), "low_risk": F.when(F.col("volatility") > 0, 1 / F.col("volatility")),
              "trend": F.when(F.col("mean") > 0, 1.0)}
    share = F.explode(F.array(*[F.struct(F.lit(name).alias("strategy"), x.alias("share")) for name, x in shares.items()]))
    chosen = estimated.select(*SERIES, share.alias("s")).select(*SERIES, "s.*").filter(F.col("share").isNotNull())
    totals = chosen.groupBy("strategy", "month").agg(F.sum("share").alias("total"))
    return chosen.join(totals, ["strategy", "month"]).select(
        "strategy", "month", "fund_code", (F.col("share") / F.col("total")).alias("weight"))


def monthly_returns(closes: DataFrame) -> DataFrame:
    """``(fund_code, month, ret)`` for each month after one with a close, up to the
    month of the last close of all; 0 where the fund has no new close."""
    corrected = corrected_closes(checked_closes(closes))
    ends = corrected.groupBy("fund_code", F.trunc("day", "month").alias("month")).agg(F.max_by("close", "day").alias("close"))
    # each close ends its month and is what the next one starts from
    none = F.lit(None).cast("double")
    both = ends.select("fund_code", F.inline(F.array(
        F.struct("month", "close", none.alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), none.alias("close"), F.col("close").alias("before")))))
    months = both.groupBy(*SERIES).agg(F.max("close").alias("close"), F.max("before").alias("before"))
    last = closes.agg(F.trunc(F.max("day"), "month")).scalar()
    return months.filter(F.col("before").isNotNull() & (F.col("month") <= last)).select(
        *SERIES, (F.coalesce("close", "before") / F.col("before") - 1).alias("ret"))


def backtest(weights: DataFrame, returns: DataFrame) -> DataFrame:
    """Per strategy and month: the number of weighted funds, their return, and the
    growth so far."""
    months = weights.join(returns, SERIES).groupBy("strategy", "month").agg(
        F.count(F.lit(1)).cast("int").alias("n_funds"), F.sum(F.col("weight") * F.col("ret")).alias("ret"))
    so_far = Window.partitionBy("strategy").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("growth", F.product(F.col("ret") + 1).over(so_far))


def strategy_backtest_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the weights of every strategy; returns what they would have earned.
    The estimates are written too, as weights and their totals both read them."""
    closes = Q.stored_closes(spark, base)
    estimated = write_table(estimates(known_closes(closes)), fresh_dir(spark, "monthly_estimates"))
    weights = write_table(strategy_weights(estimated), fresh_dir(spark, "strategy_weights"))
    return backtest(weights, monthly_returns(closes))
