"""The whole chain from raw quotes to trades as one run that can be continued."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundprep.operators.runs import Build, continue_run
from fundprep.plans import funds as FS
from fundprep.plans import portfolio as P
from fundprep.plans import quotes as Q
from fundprep.sources.tables import read_table
from fundprep.workspace import checkpoint_root


def portfolio_stages(spark: SparkSession, base: str) -> list[tuple[str, Build]]:
    """The stages by name. Each reads the input tables it needs and the stored
    tables of earlier stages, so no work is done twice."""
    formats = Q.load_formats(spark, base)
    limits = read_table(spark, base, "policy_limits")
    book = P.book_from(spark, base)
    return [
        ("quote_feed_load", lambda t: Q.quote_table(Q.parse_quotes(read_table(spark, base, "fund_quotes"), formats))),
        ("closes_snapshot", lambda t: Q.closes_snapshot(Q.consolidated_prices(t["quote_feed_load"], formats))),
        ("fund_master", lambda t: FS.fund_master_from(spark, base).select(*FS.MASTER_COLUMNS)),
        ("portfolio_weights", lambda t: P.weights(P.valuation(book, t["closes_snapshot"]))),
        ("portfolio_exposures", lambda t: P.exposures(t["portfolio_weights"], t["fund_master"],
                                                      FS.sector_weights_long(FS.sheets(spark, base)))),
        ("policy_breaches", lambda t: P.policy_breaches(t["portfolio_exposures"], limits)),
        ("rebalance_trades", lambda t: P.rebalance_trades(limits, book, t["closes_snapshot"], t["portfolio_weights"])),
    ]


def run_folder(spark: SparkSession, name: str) -> str:
    """Where the run called ``name`` keeps its tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/portfolio-runs/{name}"


def portfolio_run(spark: SparkSession, base: str, name: str) -> dict[str, DataFrame]:
    """Start the run called ``name``, or continue it after a failure."""
    return continue_run(spark, run_folder(spark, name), portfolio_stages(spark, base))
