"""Quote, document and portfolio jobs on small tables made up here."""

import datetime as dt
import math
import statistics

import pytest
from tables import rows, written

from fundprep.operators.feeds import FeedFormats
from fundprep.plans import orders, portfolio, quotes
from fundprep.sources.tables import SCHEMAS
from fundprep.streaming import quotes as streams

AT = dt.datetime
FORMATS = [(1, "close", "'", ".", "yyyy-MM-dd HH:mm:ss", "utf-8", 5), (2, "eu", ".", ",", "dd.MM.yyyy HH:mm:ss", "utf-8", 9)]
QUOTES = [
    (1, 1, "1'000", "2024-01-02 16:00:00", "100", "10", "USD", AT(2024, 1, 2, 17)),
    (1, 1, "1'000", "2024-01-02 16:00:00", "100", "10", "USD", AT(2024, 1, 2, 17)),
    (2, 1, "1'000", "2024-01-02 16:00:00", "110", "10", "USD", AT(2024, 1, 4, 17)),
    (3, 2, " 1.000", "08.01.2024 16:00:00", "121,0", "1.000", "usd", AT(2024, 1, 8, 17)),
    (4, 1, "1'000", "2024-01-08 16:00:00", "999", "5", "USD", AT(2024, 1, 8, 17)),
    (5, 1, "7", "2024-01-02 16:00:00", "2.5", "-", "USD", AT(2024, 1, 2, 17)),
    (6, 1, "7", "2024-01-03 16:00:00", "1e3", None, "USD", AT(2024, 1, 3, 17)),
    (7, 1, "x", "2024-01-03 16:00:00", "4", "1", None, AT(2024, 1, 3, 17)),
]
JAN = dt.date(2024, 1, 31)
POSITIONS = [(1, 5, 1000, 2.0, None, JAN, "broker_a", AT(2024, 2, 1)), (2, 5, 7, 40.0, None, JAN, "broker_a", AT(2024, 2, 1)),
             (3, 6, 7, 1.0, None, JAN, "manual", AT(2024, 2, 1))]
LIMITS = [(1, 5, "fund", "1000", None, None, 0.5, AT(2020, 1, 1), None), (2, 5, "fund", "7", None, None, 0.9, AT(2020, 1, 1), AT(2021, 1, 1)),
          (3, 6, "fund", "1'000", None, None, 0.5, AT(2020, 1, 1), None), (4, 6, "fund", "1000", None, None, 0.25, AT(2020, 1, 1), None)]
DOCS = [
    (1, "ins-7", 1, "instruments", '{"schema":2,"code":"7","fees":{"ter":"9,99%"}}', AT(2024, 1, 1)),
    (2, "ins-7", 2, "instruments", '{"schema":3,"code":"7","name":"N","listing":{"exchange":"X","currency":"eur"},"fees":{"ter":"0,25%","entry":1.5},'
                                   '"tags":["a"],"holdings":[{"name":"h","weight":1}]}', AT(2024, 1, 2)),
    (3, "ins-1000", 1, "instruments", '{"schema":1,"code":1000}', AT(2024, 1, 2)),
    (4, "ins-8", 1, "instruments", '{"schema":1,"code":8', AT(2024, 1, 2)), (5, "note-1", 1, "market_notes", '{"note":"n"}', AT(2024, 1, 2)),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return written(spark, tmp_path_factory.mktemp("market") / "in", fund_quotes=QUOTES, feed_formats=FORMATS, positions=POSITIONS,
                   policy_limits=LIMITS, instrument_docs=DOCS)


def test_feed_reports(spark, base):
    assert rows(quotes.feed_delivery_report_job(spark, base)) == [("1", "close", "7", "6", "1", "1", "1"), ("2", "eu", "1", "1", "0", "0", "0")]
    assert rows(quotes.quote_gap_report_job(spark, base)) == [("1000", "2024-01-02", "2024-01-08", "2", "3"), ("7", "2024-01-02", "2024-01-02", "1", "0")]
    assert rows(quotes.heavy_hitter_funds_job(spark, base, 0.3)) == [("1000", "5", "0.625")]
    assert rows(quotes.approx_distinct_funds_job(spark, base)) == [("1", "2024-01-01", "2"), ("2", "2024-01-01", "1")]
    assert dict(rows(quotes.is_numeric_text_job(spark, base).filter("quote_id IN (3, 6)"), "quote_id", "is_numeric")) == {"3": "True", "6": "False"}


def test_returns_and_performance(spark, base):
    assert rows(quotes.daily_returns_job(spark, base), "fund_code", "day", "close", "prev_day") == [("1000", "2024-01-08", "121.0000", "2024-01-02")]
    report = {r["fund_code"]: r for r in portfolio.fund_performance_report_job(spark, base).collect()}
    assert abs(report[1000]["total_return"] - 0.1) < 1e-12 and report[1000]["max_drawdown"] == 0 and report[7]["total_return"] == 0
    prices = [10.0, 12.0, 9.0, 9.9, 6.0, 13.0]
    closes = spark.createDataFrame([(1, dt.date(2024, 1, i + 1), p) for i, p in enumerate(prices)], "fund_code long, day date, close double")
    row = portfolio.performance_report(closes).first()
    returns = [b / a - 1 for a, b in zip(prices, prices[1:])]
    assert abs(row["max_drawdown"] - 0.5) < 1e-12 and abs(row["ann_vol"] - statistics.stdev(returns) * math.sqrt(252)) < 1e-12
    estimates = portfolio.rolling_estimates(quotes.daily_returns(closes), 3).orderBy("day").collect()
    assert len(estimates) == 3 and abs(estimates[1]["mean_20"] - statistics.mean(returns[1:4])) < 1e-12
    assert abs(estimates[2]["vol_20"] - statistics.stdev(returns[2:])) < 1e-12
    assert tuple(portfolio.approx_return_quantiles(quotes.daily_returns(closes)).first())[3] == sorted(returns)[2]


def test_trades_reach_the_targets(spark, base):
    got = {(r["investor_id"], r["fund_code"]): r for r in portfolio.rebalance_trades_job(spark, base).collect()}
    assert got.keys() == {(5, 1000), (6, 1000)}
    held, missing = got[5, 1000], got[6, 1000]
    assert abs(held["current_weight"] - 242 / 342) < 1e-12 and abs(held["trade_value"] + 71) < 1e-9 and abs(held["trade_units"] + 71 / 121) < 1e-9
    assert (missing["current_weight"], missing["target_weight"]) == (0, 0.25) and abs(missing["trade_value"] - 0.625) < 1e-12


def test_trades_of_a_fund_that_closed_at_zero(spark):
    day = dt.date(2024, 1, 2)
    limits = spark.createDataFrame([(1, 5, "fund", "7", None, None, 0.5, dt.datetime(2024, 1, 1), None)], SCHEMAS["policy_limits"])
    book = spark.createDataFrame([(5, 1000, day, 2.0), (5, 7, day, 3.0)], "investor_id long, fund_code long, as_of date, units double")
    closes = spark.createDataFrame([(1000, day, 10.0), (7, day, 0.0)], "fund_code long, day date, close double")
    trades = portfolio.rebalance_trades(limits, book, closes, portfolio.weights(portfolio.valuation(book, closes)))
    assert [tuple(r) for r in trades.collect()] == [(5, 7, 0.0, 0.5, 10.0, None)]
    assert orders.allocations(trades, book).count() == 0


def test_latest_and_late_quotes_from_a_stream(spark, base, tmp_path):
    formats = FeedFormats(spark.createDataFrame(FORMATS, SCHEMAS["feed_formats"]))
    source = str(tmp_path / "in")
    for part in (QUOTES[3:], QUOTES[:3]):
        spark.createDataFrame(part, SCHEMAS["fund_quotes"]).coalesce(1).write.mode("append").parquet(source)
        for start, name in ((streams.start_latest_prices, "latest"), (streams.start_late_quotes, "late")):
            start(spark, source, formats, str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")).awaitTermination()
    assert rows(streams.latest_prices(spark, str(tmp_path / "latest"))) == [
        ("1000", "2024-01-08 16:00:00", "2", "121.0000"), ("7", "2024-01-02 16:00:00", "1", "2.5000")]
    assert rows(streams.late_quotes(spark, str(tmp_path / "late")), "quote_id", "delay_hours") == [("2", "49.0")]
