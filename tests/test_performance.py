"""Portfolio return history against plain Python, on positions made up here."""

import datetime as dt
import random

from fundprep.plans.performance import return_history

POSITIONS = ("position_id long, investor_id long, fund_code long, units double, as_of date, source string, "
             "recorded_at timestamp_ntz")
CLOSES = "fund_code long, day date, close double"
DATES = [dt.date(2024, m, 28) for m in range(1, 9)]
NIGHT = dt.datetime(2024, 12, 1)


def history(spark, positions, closes):
    rows = [(i, *p[:4], p[4], p[5]) for i, p in enumerate(positions)]
    got = return_history(spark.createDataFrame(rows, POSITIONS), spark.createDataFrame(closes, CLOSES))
    return {(r["investor_id"], r["as_of"]): (r["market_value"], r["period_return"], r["growth"]) for r in got.collect()}


def test_purchases_and_sales_leave_the_return_unchanged(spark):
    closes = [(1, DATES[0], 10.0), (1, DATES[1], 11.0), (1, DATES[2], 5.5), (2, DATES[0], 3.0)]
    still = [(1, 1, 4.0, d, "a", NIGHT) for d in DATES[:3]]
    trading = [(2, 1, u, d, "a", NIGHT) for u, d in zip((4.0, 400.0, 1.0), DATES)] + [(2, 2, 7.0, DATES[2], "a", NIGHT)]
    got = history(spark, still + trading, closes)
    for date, ret in zip(DATES[1:3], (0.1, -0.5)):
        assert abs(got[1, date][1] - ret) < 1e-12 and abs(got[2, date][1] - ret) < 1e-12
        assert abs(got[1, date][2] - got[2, date][2]) < 1e-12
    assert got[2, DATES[2]][0] == 5.5 + 21 and got[1, DATES[0]] == (40.0, None, 1.0)


def test_equals_brute_force(spark):
    r = random.Random(4)
    closes = [(f, dt.date(2024, 1, 1) + dt.timedelta(days=d), r.uniform(1, 20))
              for f in range(5) for d in sorted(r.sample(range(20 * f, 230), 12))]
    positions = [(i, r.randrange(6), r.choice([-2.0, 0.0, 1.0, 3.5, 8.0]), r.choice(DATES), r.choice("ab"),
                  NIGHT + dt.timedelta(hours=r.randrange(3))) for i in range(12) for _ in range(r.randrange(1, 14))]
    got = history(spark, positions, closes)

    def book(investor, date):
        units = {}
        for fund in {p[1] for p in positions if p[0] == investor and p[3] <= date}:
            rows = [(p[3], p[4], p[5], i, p[2]) for i, p in enumerate(positions)
                    if p[0] == investor and p[1] == fund and p[3] <= date]
            latest = [x for x in rows if x[0] == max(rows)[0]]
            units[fund] = sum(max(x[2:] for x in latest if x[1] == s)[2] for s in {x[1] for x in latest})
        return units

    def close(fund, date):
        return max(((d, c) for f, d, c in closes if f == fund and d <= date), default=(None, None))[1]

    for investor in range(12):
        growth, before = 1.0, None
        for date in sorted({p[3] for p in positions if p[0] == investor}):
            held = {f: u for f, u in book(investor, date).items() if close(f, date) is not None}
            value = sum(u * close(f, date) for f, u in held.items()) if held else None
            ret = None
            if before:
                old = {f: u for f, u in book(investor, before).items() if close(f, before) is not None}
                start = sum(u * close(f, before) for f, u in old.items())
                if start > 0:
                    ret = sum(u * close(f, date) for f, u in old.items()) / start - 1
            growth *= 1 + (ret or 0)
            for x, y in zip(got.pop((investor, date)), (value, ret, growth)):
                assert (x is None) == (y is None) and (x is None or abs(x - y) < 1e-9)
            before = date
    assert not got
