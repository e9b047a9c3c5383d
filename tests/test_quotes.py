"""The quote pipeline on small built feeds (made up for the test), checked
against a plain-Python reading of the same rules."""

import datetime as dt
import re
from decimal import Decimal

from fundprep.operators.feeds import FeedFormats
from fundprep.plans import quotes as Q
from fundprep.sources.tables import SCHEMAS

FORMATS = [
    (1, "close", "'", ".", "yyyy-MM-dd HH:mm:ss", "utf-8", 5),
    (2, "eu", ".", ",", "dd.MM.yyyy HH:mm:ss", "utf-8", 3),
    (5, "fr", "  ", ",", "dd/MM/yyyy HH:mm:ss", "utf-8", 1),
]
T = dt.datetime
ROWS = [
    # id, feed, code, ts, price, volume, currency, received
    (1, 1, "1'000", "2024-01-02 16:00:00", "10.50", "1'000", "usd", T(2024, 1, 2, 16, 5)),
    (1, 1, "1'000", "2024-01-02 16:00:00", "10.50", "1'000", "usd", T(2024, 1, 2, 16, 5)),
    (2, 1, "1'000", "2024-01-02 16:00:00", "10.60", "900", "USD", T(2024, 1, 3, 9, 0)),
    (3, 2, " 1.000 ", "02.01.2024 16:00:00", "10,40", "1.200", "EUR", T(2024, 1, 2, 17, 0)),
    (4, 5, "1 000", "03/01/2024 16:30:00", "11,00005", "7", None, T(2024, 1, 3, 17, 0)),
    (5, 1, "1'000", "2024-01-04 16:00:00", "1e3", "1", "USD", T(2024, 1, 4, 17, 0)),
    (6, 1, "1'000", "2024-02-30 16:00:00", "12.00", "1", "USD", T(2024, 3, 1, 17, 0)),
    (7, 2, "2.000", "04.01.2024 16:00:00", "1.234,5", None, "EUR", T(2024, 1, 4, 17, 0)),
    (8, 2, "2.000,5", "04.01.2024 16:00:00", "5,0", None, "EUR", T(2024, 1, 4, 17, 0)),
    (9, 1, "1'000", "2024-01-05 10:00:00", "0", "1", "USD", T(2024, 1, 5, 17, 0)),
    (10, 1, "1'000", "2024-01-05 16:00:00", "12.00", "-", "USD", T(2024, 1, 5, 17, 0)),
    (11, 7, "1'000", "2024-01-05 16:00:00", "12.00", "1", "USD", T(2024, 1, 5, 17, 0)),
]
SCHEMA = ("quote_id bigint, feed_id int, fund_code string, quote_ts string, price_text string, "
          "volume_text string, currency string, received_at timestamp_ntz")


def frames(spark):
    fmt = spark.createDataFrame(FORMATS, "feed_id int, feed_name string, group_chars string, "
                                "decimal_mark string, ts_pattern string, charset string, "
                                "priority int")
    return spark.createDataFrame(ROWS, SCHEMA), FeedFormats(fmt), FeedFormats(fmt, limit=1)


def test_quote_table_compiled_and_joined_formats_agree(spark):
    raw, compiled, joined = frames(spark)
    assert compiled.compiled and not joined.compiled
    a = Q.quote_table(Q.parse_quotes(raw, compiled))
    b = Q.quote_table(Q.parse_quotes(raw, joined)).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quote_table_rules(spark):
    raw, formats, _ = frames(spark)
    got = {(r.fund_code, r.feed_id, r.quote_ts): r
           for r in Q.quote_table(Q.parse_quotes(raw, formats)).collect()}
    # the correction (later receipt) replaces the first delivery; copies collapse
    assert got[(1000, 1, T(2024, 1, 2, 16))].price == Decimal("10.6000")
    assert got[(1000, 1, T(2024, 1, 2, 16))].quote_id == 2
    assert got[(1000, 2, T(2024, 1, 2, 16))].volume == 1200
    assert got[(1000, 5, T(2024, 1, 3, 16, 30))].price == Decimal("11.0001")
    assert got[(1000, 5, T(2024, 1, 3, 16, 30))].currency is None
    assert got[(2000, 2, T(2024, 1, 4, 16))].price == Decimal("1234.5000")
    assert got[(1000, 1, T(2024, 1, 5, 10))].price == Decimal("0.0000")
    assert got[(1000, 1, T(2024, 1, 5, 16))].volume is None
    # exponent, impossible date, fractional code and unknown feed are left out
    assert len(got) == 6


def test_consolidation_closes_and_returns(spark):
    raw, formats, _ = frames(spark)
    cons = {(r.fund_code, r.quote_ts): r for r in Q.consolidated_prices(
        Q.quote_table(Q.parse_quotes(raw, formats)), formats).collect()}
    jan2 = cons[(1000, T(2024, 1, 2, 16))]
    assert (jan2.feed_id, jan2.price, jan2.n_feeds, jan2.spread) == (
        1, Decimal("10.6000"), 2, Decimal("0.2000"))
    closes = {(r.fund_code, r.day): r.close for r in Q.daily_closes(
        spark.createDataFrame(list(cons.values()))).collect()}
    assert closes[(1000, dt.date(2024, 1, 5))] == Decimal("12.0000")
    rets = {r.day: r for r in Q.daily_returns(Q.daily_closes(
        spark.createDataFrame(list(cons.values())))).filter("fund_code = 1000").collect()}
    assert rets[dt.date(2024, 1, 3)].prev_day == dt.date(2024, 1, 2)
    assert abs(rets[dt.date(2024, 1, 3)].ret - (11.0001 / 10.6 - 1)) < 1e-12
    assert dt.date(2024, 1, 2) not in rets


def test_quote_times_are_parsed_once(spark):
    raw, formats, _ = frames(spark)
    plan = Q.typed_quotes(Q.parse_quotes(raw, formats))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("dd.MM.yyyy HH:mm:ss") == 1


def test_parsing_many_feeds_stays_in_methods_that_the_jvm_compiles(spark, capsys):
    feeds = [(i, f"feed {i}", group, mark, "yyyy-MM-dd HH:mm:ss", "utf-8", i)
             for i, (group, mark) in enumerate([("'", "."), (".", ","), ("' ", "."), (",", "."), ("  ", ","), ("", ".")])]
    formats = FeedFormats(spark.createDataFrame(feeds, SCHEMAS["feed_formats"]))
    rows = [(i, i % 6, "1000", "2024-01-02 10:00:00", text, text, "eur", None)
            for i, text in enumerate(["1'000.5", "1.000,50", "1' 000.", "1,000.00", "1 000,0", ".0", "1,5", "1.5,5,5", "1,0", "1.0,0", "1.5", ""])]
    parsed = Q.parse_quotes(spark.createDataFrame(rows, SCHEMAS["fund_quotes"]), formats)
    found = [(str(r["price"]), r["volume"]) for r in parsed.orderBy("quote_id").collect()]
    assert found == [("1000.5000", None), ("1000.5000", None), ("1000.0000", 1000), ("1000.0000", 1000), ("1000.0000", 1000), ("0.0000", 0),
                     ("None", None), ("None", None), ("None", None), ("1.0000", 1), ("None", None), ("None", None)]
    parsed.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
