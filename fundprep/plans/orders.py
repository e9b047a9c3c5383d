"""Orders to fund companies from the trades of all investors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundprep.operators.tables import write_table
from fundprep.plans import portfolio as P
from fundprep.workspace import fresh_dir


def whole_units(units: Column) -> Column:
    """Units cut to a whole number toward 0. Rounding to 6 decimals first keeps
    2.9999999999 from becoming 2; NULL if not finite."""
    cut = F.round(units, 6)
    return F.when(F.abs(units) < float("inf"), F.when(cut < 0, F.ceil(cut)).otherwise(F.floor(cut)))


def allocations(trades: DataFrame, book: DataFrame) -> DataFrame:
    """``(investor_id, fund_code, units)``: the whole units that each investor
    buys (above 0) or sells. Nobody sells more than the whole units held."""
    held = book.select("investor_id", "fund_code", F.greatest(whole_units(F.col("units")), F.lit(0)).alias("held"))
    units = F.greatest(whole_units(F.col("trade_units")), -F.coalesce("held", F.lit(0)))
    return (trades.filter(whole_units(F.col("trade_units")).isNotNull())
            .join(held, ["investor_id", "fund_code"], "left")
            .select("investor_id", "fund_code", units.cast("long").alias("units")).filter(F.col("units") != 0))


def fund_orders(allocated: DataFrame) -> DataFrame:
    """One order per fund; its allocations add up to ``net_units``."""
    bought, sold = F.col("units") > 0, F.col("units") < 0
    total = lambda which, units: F.coalesce(F.sum(F.when(which, units)), F.lit(0))
    return allocated.groupBy("fund_code").agg(
        F.count_if(bought).cast("int").alias("n_buyers"), F.count_if(sold).cast("int").alias("n_sellers"),
        total(bought, F.col("units")).alias("buy_units"), total(sold, -F.col("units")).alias("sell_units"),
        F.sum("units").alias("net_units"))


def trade_orders_job(spark: SparkSession, base: str) -> DataFrame:
    """Write every investor's allocation; returns the orders."""
    allocated = allocations(P.rebalance_trades_from(spark, base), P.book_from(spark, base))
    return fund_orders(write_table(allocated, fresh_dir(spark, "allocations")))
