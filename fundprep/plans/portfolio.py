"""Holdings, valuation, weights, exposures, policy checks and fund return
analytics.

Sizes that bound the plans: after the daily reduction a fund has one close
per calendar day; after the book is built an investor has one row per fund.
Windows are only ever partitioned by one of those two keys, so no window
partition grows with the raw feed or the position history, and a hot fund or
a large investor stays a bounded partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundprep.functions import numbers as N
from pyspark.cloudpickle import register_pickle_by_value

from fundprep.operators import covariance, minvar
from fundprep.operators.asof import asof_join
from fundprep.operators.tables import write_table
from fundprep.plans import funds as FS
from fundprep.plans import quotes as Q
from fundprep.sources.tables import read_table
from fundprep.workspace import fresh_dir

MARKET_FUND = 1000
MIN_COMMON = 20
TRADING_DAYS = 252
#: The pairs between two groups of so many funds fit into one task.
GROUP_FUNDS = 2048

# ---------------------------------------------------------------- book


def position_book_latest(positions: DataFrame) -> DataFrame:
    """Latest snapshot per investor and fund; on that date each source
    counts once (latest ``recorded_at``, then larger ``position_id``).

    All three steps share the partitioning by ``(investor_id, fund_code)``,
    so the plan has a single shuffle.
    """
    pair = Window.partitionBy("investor_id", "fund_code")
    src = Window.partitionBy("investor_id", "fund_code", "source").orderBy(
        F.col("recorded_at").desc(), F.col("position_id").desc())
    df = (positions.withColumn("_latest", F.max("as_of").over(pair))
          .filter(F.col("as_of") == F.col("_latest"))
          .withColumn("_rn", F.row_number().over(src))
          .filter(F.col("_rn") == 1))
    return df.groupBy("investor_id", "fund_code").agg(
        F.max("as_of").alias("as_of"),
        F.sum("units").alias("units"),
        F.when(F.count("cost_basis") == F.count(F.lit(1)), F.sum("cost_basis"))
        .alias("cost_basis"),
        F.count(F.lit(1)).cast("int").alias("n_sources"))


def book_from(spark: SparkSession, base: str) -> DataFrame:
    return position_book_latest(read_table(spark, base, "positions"))


def position_book_latest_job(spark: SparkSession, base: str) -> DataFrame:
    return book_from(spark, base)


# ---------------------------------------------------------------- valuation


def valuation(book: DataFrame, closes: DataFrame) -> DataFrame:
    """Each book row valued at its fund's latest close on or before the
    position date."""
    priced = asof_join(book, closes, "fund_code", "as_of", "day", ["close"])
    return priced.select(
        "investor_id", "fund_code", "as_of", "units",
        F.col("matched_date").alias("price_day"), "close",
        (F.col("units") * F.col("close").cast("double")).alias("market_value"))


def valuation_from(spark: SparkSession, base: str) -> DataFrame:
    return valuation(book_from(spark, base), Q.closes_from(spark, base))


def portfolio_valuation_job(spark: SparkSession, base: str) -> DataFrame:
    return valuation_from(spark, base)


def weights(valued: DataFrame) -> DataFrame:
    """Each holding's share of its investor's total value (non-NULL values
    summed). An investor's window holds one row per held fund."""
    inv = Window.partitionBy("investor_id")
    df = valued.withColumn("total", F.coalesce(F.sum("market_value").over(inv), F.lit(0.0)))
    return df.select("investor_id", "fund_code", "market_value", "total",
                     F.when(F.col("total") != 0, F.col("market_value") / F.col("total"))
                     .alias("weight"))


def weights_from(spark: SparkSession, base: str) -> DataFrame:
    return weights(valuation_from(spark, base))


def portfolio_weights_job(spark: SparkSession, base: str) -> DataFrame:
    return weights_from(spark, base)


# ---------------------------------------------------------------- exposures


def exposures(held: DataFrame, master: DataFrame, sectors: DataFrame) -> DataFrame:
    """Sum of weights per investor by style, size, currency, sector and fund.

    The fund attribute tables have one row per fund (sectors: one per fund
    and sector), so they are broadcast after a size check.
    """
    held = held.filter(F.col("weight").isNotNull()).select("investor_id", "fund_code", "weight")
    attrs = master.select(F.col("code").alias("fund_code"),
                          "style", "size", "currency")
    by_attr = held.join(attrs, "fund_code", "left").selectExpr(
        "investor_id", "weight",
        "stack(4, 'style', style, 'size', size, 'currency', currency, "
        "'fund', cast(fund_code as string)) as (dimension, dim_value)")
    by_attr = by_attr.filter(F.col("dim_value").isNotNull())
    sec = sectors.select(F.col("code").alias("fund_code"), "sector",
                         "weight_pct")
    by_sector = held.join(sec, "fund_code").select(
        "investor_id", F.lit("sector").alias("dimension"), F.col("sector").alias("dim_value"),
        (F.col("weight") * F.col("weight_pct").cast("double") / 100.0).alias("weight"))
    both = by_attr.select("investor_id", "dimension", "dim_value", "weight") \
        .unionByName(by_sector)
    out = both.groupBy("investor_id", "dimension", "dim_value").agg(
        F.sum("weight").alias("exposure"))
    return out.filter(F.col("exposure").isNotNull() & (F.col("exposure") != 0))


def exposures_from(spark: SparkSession, base: str) -> DataFrame:
    held = write_table(weights_from(spark, base), fresh_dir(spark, "portfolio_weights"))
    return exposures(held, FS.fund_master_from(spark, base),
                     FS.sector_weights_long(FS.sheets(spark, base)))


def portfolio_exposures_job(spark: SparkSession, base: str) -> DataFrame:
    return exposures_from(spark, base)


def limits_in_force(limits: DataFrame) -> DataFrame:
    return limits.filter(F.col("valid_to").isNull())


def policy_breaches(exposure: DataFrame, limits: DataFrame) -> DataFrame:
    """Every current limit that the investor's exposure breaks; a missing
    exposure counts as 0."""
    cur = limits_in_force(limits)
    df = cur.join(exposure, ["investor_id", "dimension", "dim_value"], "left") \
        .withColumn("exposure", F.coalesce("exposure", F.lit(0.0)))
    lo, hi, x = F.col("min_weight"), F.col("max_weight"), F.col("exposure")
    status = (F.when(lo.isNotNull() & hi.isNotNull() & (lo > hi), F.lit("invalid"))
              .when(lo.isNotNull() & (x < lo), F.lit("below"))
              .when(hi.isNotNull() & (x > hi), F.lit("above")))
    return (df.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("limit_id", "investor_id", "dimension", "dim_value", "exposure",
                    "min_weight", "max_weight", "status"))


def policy_breaches_job(spark: SparkSession, base: str) -> DataFrame:
    return policy_breaches(exposures_from(spark, base), read_table(spark, base, "policy_limits"))


def limits_as_of(positions: DataFrame, limits: DataFrame) -> DataFrame:
    """For each holding snapshot date, the investor's limits in force then.

    An equi-join on the investor with a validity filter; per investor the
    join sees its snapshot dates (one per month) against its limit versions.
    """
    snaps = positions.select("investor_id", "as_of").distinct()
    start = F.col("as_of").cast("timestamp_ntz")
    df = snaps.join(limits, "investor_id")
    df = df.filter((F.col("valid_from") <= start)
                   & (F.col("valid_to").isNull() | (F.col("valid_to") > start)))
    return df.select("investor_id", "as_of", "limit_id", "dimension", "dim_value",
                     "min_weight", "max_weight", "target_weight")


def limits_as_of_job(spark: SparkSession, base: str) -> DataFrame:
    return limits_as_of(read_table(spark, base, "positions"),
                        read_table(spark, base, "policy_limits"))


def fund_targets(limits: DataFrame) -> DataFrame:
    """``(investor_id, fund_code, target_weight)`` from the fund limits in force;
    of several for one fund, the one with the largest id counts."""
    targets = (limits_in_force(limits).filter((F.col("dimension") == "fund") & F.col("target_weight").isNotNull())
               .withColumn("fund_code", N.parse_digits("dim_value"))
               .filter(F.col("fund_code").isNotNull()))
    pick = Window.partitionBy("investor_id", "fund_code").orderBy(F.col("limit_id").desc())
    return (targets.withColumn("_rn", F.row_number().over(pick)).filter(F.col("_rn") == 1)
            .select("investor_id", "fund_code", "target_weight"))


def rebalance_trades(limits: DataFrame, book: DataFrame, closes: DataFrame, held: DataFrame) -> DataFrame:
    """Trades to the current fund targets: the value and units that move each
    targeted fund's weight to its target. ``held`` has the weights of ``book``.
    At a close of 0 no number of units has that value, so it is NULL."""
    totals = held.groupBy("investor_id").agg(F.max("total").alias("total"))
    latest = book.groupBy("investor_id").agg(F.max("as_of").alias("latest_as_of"))
    t = (fund_targets(limits).join(totals, "investor_id").join(latest, "investor_id")
         .filter(F.col("total") > 0))
    t = asof_join(t, closes, "fund_code", "latest_as_of", "day", ["close"])
    t = t.filter(F.col("close").isNotNull())
    cur = held.select("investor_id", "fund_code", F.col("weight").alias("current_weight"),
                      F.lit(True).alias("_held"))
    # Not held is a weight of 0; held without a known weight stays unknown.
    t = t.join(cur, ["investor_id", "fund_code"], "left") \
        .withColumn("current_weight", F.when(F.col("_held"), F.col("current_weight"))
                    .otherwise(F.lit(0.0)))
    trade_value = (F.col("target_weight") - F.col("current_weight")) * F.col("total")
    return t.select("investor_id", "fund_code", "current_weight", "target_weight",
                    trade_value.alias("trade_value"),
                    F.try_divide(trade_value, F.col("close").cast("double")).alias("trade_units"))


def stored_portfolio(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The book, the daily closes and the portfolio weights, the last two written
    once for jobs that read them several times."""
    book, closes = book_from(spark, base), Q.stored_closes(spark, base)
    return book, closes, write_table(weights(valuation(book, closes)), fresh_dir(spark, "portfolio_weights"))


def rebalance_trades_from(spark: SparkSession, base: str) -> DataFrame:
    return rebalance_trades(read_table(spark, base, "policy_limits"), *stored_portfolio(spark, base))


def rebalance_trades_job(spark: SparkSession, base: str) -> DataFrame:
    return rebalance_trades_from(spark, base)


def current_fees(instruments: DataFrame) -> DataFrame:
    """``(fund_code, ter, entry_fee)``: the fees in percent from each fund's
    latest instrument row."""
    pick = Window.partitionBy("code").orderBy(F.col("loaded_at").desc(), F.col("doc_key").desc())
    return (instruments.filter(F.col("code").isNotNull())
            .withColumn("_rn", F.row_number().over(pick)).filter(F.col("_rn") == 1)
            .select(F.col("code").alias("fund_code"), "ter", "entry_fee"))


def fee_screening(held: DataFrame, instruments: DataFrame) -> DataFrame:
    """Weighted ongoing fee and entry-fee funds per investor."""
    fees = current_fees(instruments).withColumn("ter", F.col("ter").cast("double"))
    df = held.filter(F.col("weight").isNotNull()).join(fees, "fund_code",
                                                       "left")
    known = F.col("ter").isNotNull()
    return df.groupBy("investor_id").agg(
        F.sum(F.when(known, F.col("weight") * F.col("ter"))).alias("weighted_ter"),
        F.coalesce(F.sum(F.when(known, F.col("weight"))), F.lit(0.0)).alias("ter_coverage"),
        F.count_if(F.col("entry_fee") > 0).cast("int").alias("n_entry_fee_funds"),
        F.count(F.lit(1)).cast("int").alias("n_funds"))


def fee_screening_job(spark: SparkSession, base: str) -> DataFrame:
    from fundprep.plans.documents import instrument_docs_current
    return fee_screening(weights_from(spark, base),
                         instrument_docs_current(read_table(spark, base, "instrument_docs")))


# ---------------------------------------------------------------- return analytics


def rolling_estimates(returns: DataFrame, n: int = 20) -> DataFrame:
    """Trailing mean and sample volatility of each fund's last ``n`` returns,
    from its ``n``-th return on."""
    w = Window.partitionBy("fund_code").orderBy("day")
    frame = w.rowsBetween(-(n - 1), 0)
    df = returns.select("fund_code", "day",
                        F.row_number().over(w).alias("_k"),
                        F.avg("ret").over(frame).alias("mean_20"),
                        F.stddev_samp("ret").over(frame).alias("vol_20"))
    return (df.filter(F.col("_k") >= n)
            .select("fund_code", "day", "mean_20", "vol_20",
                    (F.col("mean_20") * TRADING_DAYS).alias("ann_mean_20")))


def rolling_return_estimates_job(spark: SparkSession, base: str) -> DataFrame:
    return rolling_estimates(Q.returns_from(spark, base))


def performance_report(closes: DataFrame) -> DataFrame:
    """Total return, annualised volatility and maximum drawdown per fund,
    from one window pass over its daily closes and one aggregate on the same
    partitioning."""
    w = Window.partitionBy("fund_code").orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    close = F.col("close").cast("double")
    df = closes.select(
        "fund_code", "day", "close",
        (F.try_divide(close, F.lag(close).over(w)) - 1.0).alias("ret"),
        (F.lit(1.0) - F.try_divide(close, F.max(close).over(running))).alias("dd"))
    agg = df.groupBy("fund_code").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("n_closes"),
        F.min_by("close", "day").cast("double").alias("_first"),
        F.max_by("close", "day").cast("double").alias("_last"),
        F.count("ret").alias("_n_ret"),
        F.stddev_samp("ret").alias("_sd"),
        F.max("dd").alias("max_drawdown"))
    return agg.select(
        "fund_code", "first_day", "last_day", "n_closes",
        (F.try_divide(F.col("_last"), F.col("_first")) - 1.0).alias("total_return"),
        F.when(F.col("_n_ret") >= 2, F.col("_sd") * math.sqrt(TRADING_DAYS)).alias("ann_vol"),
        F.greatest(F.coalesce("max_drawdown", F.lit(0.0)), F.lit(0.0)).alias("max_drawdown"))


def fund_performance_report_job(spark: SparkSession, base: str) -> DataFrame:
    return performance_report(Q.closes_from(spark, base))


def correlation(a: str, b: str) -> Column:
    """Pearson correlation of two columns; NULL where one of them is constant."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    spread = F.stddev_samp(F.when(both, F.col(a))) * F.stddev_samp(F.when(both, F.col(b)))
    return F.try_divide(F.covar_samp(a, b), spread)


def fund_beta(returns: DataFrame, market_fund: int = MARKET_FUND,
              min_common: int = MIN_COMMON) -> DataFrame:
    """Beta and correlation of every fund against the market fund's returns
    on common dates. The market series has one row per day, so it is
    broadcast after a size check."""
    market = returns.filter(F.col("fund_code") == market_fund).select(
        "day", F.col("ret").alias("_m"), F.lit(True).alias("_day"))
    df = returns.join(market, "day", "left")
    agg = df.groupBy("fund_code").agg(
        F.count("_day").cast("int").alias("n_common"),
        F.covar_samp("ret", "_m").alias("_cov"),
        F.var_samp("_m").alias("_var"),
        correlation("ret", "_m").alias("_corr"))
    ok = (F.col("n_common") >= min_common) & (F.col("_var") > 0)
    is_market = F.col("fund_code") == market_fund
    return agg.select(
        "fund_code", "n_common",
        F.when(ok, F.when(is_market, F.lit(1.0)).otherwise(F.col("_cov") / F.col("_var")))
        .alias("beta"),
        F.when(ok, F.when(is_market, F.lit(1.0)).otherwise(F.col("_corr"))).alias("correlation"))


def fund_beta_job(spark: SparkSession, base: str) -> DataFrame:
    return fund_beta(Q.stored_returns(spark, base))


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """5th, 50th and 95th percentile of each fund's returns from a
    mergeable quantile sketch (rank error about n / accuracy); each value is
    one of the fund's actual returns."""
    q = F.percentile_approx("ret", [0.05, 0.5, 0.95], accuracy)
    agg = returns.filter(F.col("ret").isNotNull()).groupBy("fund_code").agg(
        F.count(F.lit(1)).alias("n_returns"), q.alias("_q"))
    return agg.select("fund_code", "n_returns", F.col("_q")[0].alias("p05"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))


def approx_return_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_return_quantiles(Q.returns_from(spark, base))


# ---------------------------------------------------------------- covariance


def held_pairs(book: DataFrame) -> DataFrame:
    """``(investor_id, fund_a, fund_b)`` with ``fund_a <= fund_b`` for every
    two funds in one investor's book, each fund with itself included."""
    h = book.select("investor_id", "fund_code").distinct()
    a = h.select("investor_id", F.col("fund_code").alias("fund_a"))
    b = h.select("investor_id", F.col("fund_code").alias("fund_b"))
    return a.join(b, "investor_id").filter(F.col("fund_a") <= F.col("fund_b"))


def return_covariance(pairs: DataFrame, returns: DataFrame, min_common: int = MIN_COMMON,
                      group_size: int = GROUP_FUNDS) -> DataFrame:
    """Sample covariance and correlation of daily returns for each distinct
    fund pair over their common dates.

    Funds are dealt into groups of about ``group_size``, and the pairs between two
    groups are worked on together. So a fund's returns, one row here, are moved once
    for each group and not once for each pair."""
    series = returns.where("fund_code IS NOT NULL").groupBy("fund_code").agg(
        F.sort_array(F.collect_list(F.struct(F.unix_date("day").alias("day"), "ret"))).alias("s"))
    series = write_table(series.select("fund_code", F.col("s.day").alias("days"), F.col("s.ret").alias("returns")),
                         fresh_dir(pairs.sparkSession, "return_series"))
    n_groups = series.count() // group_size + 1
    group = lambda fund: F.pmod(F.xxhash64(fund), F.lit(n_groups))
    meeting = lambda x, y: (F.least(x, y).alias("low"), F.greatest(x, y).alias("high"))
    copies = series.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
    copies = copies.select(*meeting(group("fund_code"), F.col("other")), "fund_code", "days", "returns")
    p = pairs.select("fund_a", "fund_b").distinct().select(*meeting(group("fund_a"), group("fund_b")), "fund_a", "fund_b")
    register_pickle_by_value(covariance)
    out = (p.groupBy("low", "high").cogroup(copies.groupBy("low", "high"))
           .applyInArrow(covariance.common_statistics, covariance.STATISTICS))
    enough = F.col("n_common") >= min_common
    return out.select("fund_a", "fund_b", "n_common", F.when(enough, F.col("covariance")).alias("covariance"),
                      F.when(enough, F.col("correlation")).alias("correlation"))


def return_covariance_job(spark: SparkSession, base: str) -> DataFrame:
    return return_covariance(held_pairs(book_from(spark, base)), Q.returns_from(spark, base))


# ---------------------------------------------------------------- minimum variance


def min_variance_weights(pairs: DataFrame, covariances: DataFrame) -> DataFrame:
    """Per investor whose every fund pair has a covariance: the long-only
    minimum-variance weights. Each investor's covariance matrix (one row per
    fund pair of its book) is solved in its own group with numpy. Investors with
    an unknown covariance are left out before their matrix is put together."""
    unknown = covariances.where("covariance IS NULL").select("fund_a", "fund_b")
    unsolvable = pairs.join(unknown, ["fund_a", "fund_b"]).select("investor_id").distinct()
    df = pairs.join(unsolvable, "investor_id", "left_anti").join(
        covariances.select("fund_a", "fund_b", "covariance"), ["fund_a", "fund_b"], "left")
    register_pickle_by_value(minvar)
    return df.groupBy("investor_id").applyInPandas(minvar.solve_investor, minvar.OUTPUT_SCHEMA)


def min_variance_weights_job(spark: SparkSession, base: str) -> DataFrame:
    pairs = held_pairs(write_table(book_from(spark, base), fresh_dir(spark, "position_book")))
    cov = write_table(return_covariance(pairs, Q.returns_from(spark, base)), fresh_dir(spark, "return_covariance"))
    return min_variance_weights(pairs, cov)


# The same results stated in SQL (DuckDB dialect, input tables as views by name), used by the
# tests to check the jobs above.
POSITION_BOOK_LATEST_SQL = """
WITH latest AS (
  SELECT *, max(as_of) OVER (PARTITION BY investor_id, fund_code) AS latest_as_of
  FROM positions),
per_source AS (
  SELECT *, row_number() OVER (PARTITION BY investor_id, fund_code, source
                               ORDER BY recorded_at DESC, position_id DESC) AS rn
  FROM latest WHERE as_of = latest_as_of)
SELECT investor_id, fund_code, max(as_of) AS as_of, sum(units) AS units,
       CASE WHEN count(cost_basis) = count(*) THEN sum(cost_basis) END AS cost_basis,
       CAST(count(*) AS INTEGER) AS n_sources
FROM per_source WHERE rn = 1 GROUP BY investor_id, fund_code
"""

LIMITS_AS_OF_SQL = """
SELECT s.investor_id, s.as_of, l.limit_id, l.dimension, l.dim_value, l.min_weight,
       l.max_weight, l.target_weight
FROM (SELECT DISTINCT investor_id, as_of FROM positions) s
JOIN policy_limits l ON l.investor_id = s.investor_id
WHERE l.valid_from <= CAST(s.as_of AS TIMESTAMP)
  AND (l.valid_to IS NULL OR l.valid_to > CAST(s.as_of AS TIMESTAMP))
"""
