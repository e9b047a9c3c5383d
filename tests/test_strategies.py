"""Strategies against plain Python, on closes made up here."""

import datetime as dt
import random
from decimal import Decimal
from statistics import fmean, median, stdev

from fundprep.plans import strategies

CLOSES = "fund_code long, day date, close decimal(18,4)"


def fund(seed, first, n):
    r, level, out = random.Random(seed), 50.0, {}
    for i in range(first, first + n):
        level *= 1 + r.gauss(0.0005, 0.01)
        if r.random() < 0.7:
            out[dt.date(2024, 1, 1) + dt.timedelta(days=i)] = Decimal(f"{r.choice([0, level * 9]) if r.random() < 0.1 else level:.4f}")
    return out


FUNDS = {1: fund(1, 0, 200), 2: fund(2, 20, 100), 3: fund(3, 90, 110), 4: fund(4, 0, 25),
         5: {dt.date(2024, 1, 1) + dt.timedelta(days=i): Decimal(7) for i in range(70)}}


def corrected(closes):
    out = {}
    for day, close in closes.items():
        known = [d for d in closes if closes[d] and d != day]
        near = [d for d in known if d < day][-5:] + [d for d in known if d > day][:5]
        level = median(closes[d] for d in near) if near else None
        if not close or near and abs(close - level) > level / 2:
            close = level
        if close is not None:
            out[day] = float(close)
    return out


def weights_of(funds, month):
    shares = {"equal": {}, "low_risk": {}, "trend": {}}
    before = (month - dt.timedelta(days=1)).replace(day=1)
    for code, closes in funds.items():
        known = corrected({d: c for d, c in closes.items() if d < month})
        prices = list(known.values())[-21:]
        if len(prices) == 21 and max(known) >= before:
            returns = [b / a - 1 for a, b in zip(prices, prices[1:])]
            shares["equal"][code] = 1.0
            if stdev(returns) > 0:
                shares["low_risk"][code] = 1 / stdev(returns)
            if fmean(returns) > 0:
                shares["trend"][code] = 1.0
    return {(s, month, code): x / sum(some.values()) for s, some in shares.items() for code, x in some.items()}


def frame(spark, funds):
    return spark.createDataFrame([(f, d, c) for f, closes in funds.items() for d, c in closes.items()], CLOSES)


def found_weights(spark, funds):
    got = strategies.strategy_weights(strategies.estimates(strategies.known_closes(frame(spark, funds))))
    return {(r["strategy"], r["month"], r["fund_code"]): r["weight"] for r in got.collect()}, got


def test_weights_and_returns_equal_brute_force(spark):
    got, table = found_weights(spark, FUNDS)
    months = [dt.date(2024, m, 1) for m in range(1, 10)]
    want = {k: w for m in months for k, w in weights_of(FUNDS, m).items()}
    assert got.keys() == want.keys() and len({k[2] for k in want}) == 4
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)

    final = {code: corrected(closes) for code, closes in FUNDS.items()}
    last, growth, rows = max(max(c) for c in FUNDS.values()), {}, {}
    for month in months[:last.month]:
        end = month.replace(month=month.month + 1)
        price = lambda code, day: [c for d, c in final[code].items() if d < day][-1]
        for name in ("equal", "low_risk", "trend"):
            some = {k[2]: w for k, w in want.items() if k[:2] == (name, month)}
            if some:
                ret = sum(w * (price(f, end) / price(f, month) - 1) for f, w in some.items())
                growth[name] = growth.get(name, 1.0) * (1 + ret)
                rows[name, month] = (len(some), ret, growth[name])
    result = strategies.backtest(table, strategies.monthly_returns(frame(spark, FUNDS)))
    found = {(r["strategy"], r["month"]): (r["n_funds"], r["ret"], r["growth"]) for r in result.collect()}
    assert found.keys() == rows.keys()
    for key, (n, ret, grown) in rows.items():
        assert found[key][0] == n and abs(found[key][1] - ret) < 1e-9 and abs(found[key][2] - grown) < 1e-9


def test_later_closes_never_change_weights(spark):
    month = dt.date(2024, 5, 1)
    changed = {f: {d: c * 3 if d >= month else c for d, c in closes.items()} for f, closes in FUNDS.items()}
    before, after = (({k: w for k, w in found_weights(spark, f)[0].items() if k[1] <= month}) for f in (FUNDS, changed))
    assert before == after and before


def test_monthly_returns_correct_closes_once(spark):
    plan = strategies.monthly_returns(frame(spark, FUNDS))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array") == 1
