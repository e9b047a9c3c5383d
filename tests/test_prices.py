"""Price correction and return estimates against plain Python, on closes made up here."""

import datetime as dt
import random
from decimal import Decimal
from statistics import fmean, median

from pyspark.sql import functions as F

from fundprep.plans import portfolio, prices
from fundprep.plans import quotes as Q

START = dt.date(2024, 1, 1)
CLOSES = "fund_code long, day date, close decimal(18,4)"


def series(seed, n):
    """Closes with gaps, zeros in a row, and misread numbers."""
    r = random.Random(seed)
    level, out = 100.0, {}
    for i in range(n):
        level *= 1 + r.gauss(0, 0.02)
        if r.random() < 0.8:
            close = r.choice([0, 0, level * 10, level / 10]) if r.random() < 0.15 else level
            out[START + dt.timedelta(days=i)] = Decimal(f"{close:.4f}")
    return out


FUNDS = {1: series(1, 90), 2: series(2, 12), 3: {START: Decimal(0)}, 4: {START: Decimal(5)},
         5: dict.fromkeys([START + dt.timedelta(days=i) for i in range(3)], Decimal(0)),
         6: {START + dt.timedelta(days=i): Decimal(x) for i, x in enumerate(["1.0000", "1.5000", "1.0000", "1.5001"])}}


def table(spark, funds=FUNDS):
    return spark.createDataFrame([(f, d, c) for f, closes in funds.items() for d, c in closes.items()], CLOSES)


def expected(funds):
    checked = {}
    for fund, closes in funds.items():
        for day, close in closes.items():
            known = [d for d in sorted(closes) if closes[d] and d != day]
            near = [d for d in known if d < day][-5:] + [d for d in known if d > day][:5]
            level = median(closes[d] for d in near) if near else None
            reason = "zero" if not close else "jump" if near and abs(close - level) > level / 2 else None
            checked[fund, day] = (close, level, reason)
    return checked


def test_levels_and_reasons_equal_brute_force(spark):
    want = expected(FUNDS)
    got = {(r["fund_code"], r["day"]): r for r in prices.checked_closes(table(spark)).collect()}
    assert got.keys() == want.keys()
    for key, (close, level, reason) in want.items():
        assert got[key]["reason"] == reason and got[key]["close"] == close
        assert got[key]["level"] == (None if level is None else float(level))
    assert {reason for _, _, reason in want.values()} == {None, "zero", "jump"}
    corrected = {(r["fund_code"], r["day"]): r["close"]
                 for r in prices.corrected_closes(prices.checked_closes(table(spark))).collect()}
    assert corrected == {k: float(level if reason else close) for k, (close, level, reason) in want.items()
                         if not reason or level is not None}


def returns_of(spark, closes):
    return Q.daily_returns(table(spark, {1: closes}))


def test_closes_are_sorted_once_and_without_their_neighbours(spark):
    plan = prices.checked_closes(table(spark))._jdf.queryExecution().sparkPlan().toString()
    assert sum(line.lstrip(" :+-*").startswith("Window ") for line in plan.splitlines()) == 1 and "collect_list" not in plan


def test_levels_are_computed_once_for_each_close(spark):
    plan = prices.corrected_closes(prices.checked_closes(table(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array") == 1


def test_estimates_and_errors_equal_brute_force(spark):
    closes = {d: c for d, c in series(7, 90).items() if c}
    returns = returns_of(spark, closes)
    rets = [r["ret"] for r in returns.orderBy("day").collect()]
    pairs = [(fmean(rets[i - 19:i + 1]), fmean(rets[i + 1:i + 21])) for i in range(19, len(rets) - 20)]
    row = prices.estimate_errors(prices.tested_estimates(returns)).first()
    assert row["n_days"] == len(pairs) > 10
    want = {"bias": fmean(e - r for e, r in pairs), "rmse": fmean((e - r)**2 for e, r in pairs)**0.5,
            "rmse_zero": fmean(r * r for _, r in pairs)**0.5, "hit_rate": fmean((e > 0) == (r > 0) for e, r in pairs)}
    for name, value in want.items():
        assert abs(row[name] - value) < 1e-12


def test_later_returns_never_change_an_estimate(spark):
    closes = {d: c for d, c in series(7, 90).items() if c}
    day = sorted(closes)[30]
    changed = {d: c * 2 if d > day else c for d, c in closes.items()}
    estimates = [{r["day"]: r["estimate"] for r in prices.tested_estimates(returns_of(spark, c)).collect()}
                 for c in (closes, changed)]
    assert any(d <= day for d in estimates[0])
    assert all(estimates[0][d] == estimates[1][d] for d in estimates[0] if d <= day)
    assert any(estimates[0][d] != estimates[1][d] for d in estimates[0])


def test_jobs_on_the_stored_closes_equal_those_on_the_feed(spark, sf001):
    stored = Q.stored_closes(spark, sf001)
    assert stored.count() == stored.select("fund_code", "day").distinct().count()
    assert stored.filter(F.to_date("quote_ts") != F.col("day")).count() == 0
    for ours, feed in [(Q.daily_returns(stored), Q.returns_from(spark, sf001)),
                       (portfolio.valuation(portfolio.book_from(spark, sf001), stored), portfolio.valuation_from(spark, sf001))]:
        assert ours.exceptAll(feed).count() == 0 and feed.exceptAll(ours).count() == 0
    again = Q.stored_closes(spark, sf001)
    assert stored.exceptAll(again).count() == 0 and again.exceptAll(stored).count() == 0
