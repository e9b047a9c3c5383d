"""Portfolio statistics on small returns made up here."""

import datetime
import random

import numpy as np
from fundprep.plans import portfolio


def returns(spark, by_fund):
    start = datetime.date(2024, 1, 1)
    rows = [(fund, start + datetime.timedelta(days=day), float(r))
            for fund, some in by_fund.items() for day, r in some.items()]
    return spark.createDataFrame(rows, "fund_code long, day date, ret double")


def test_beta_of_constant_and_disjoint_funds(spark):
    market = {d: (d % 5) / 100 for d in range(80)}
    got = {r["fund_code"]: r for r in portfolio.fund_beta(returns(spark, {
        1000: market, 1: {d: 2 * r for d, r in market.items()}, 2: {d: 0 for d in market},
        3: {500: 0.1}})).collect()}
    assert abs(got[1]["beta"] - 2) < 1e-9 and abs(got[1]["correlation"] - 1) < 1e-9
    assert got[2]["beta"] == 0 and got[2]["correlation"] is None
    assert (got[3]["n_common"], got[3]["beta"]) == (0, None)


def test_covariance_with_a_constant_fund(spark):
    series = {d: (d % 7) / 100 for d in range(80)}
    pairs = spark.createDataFrame([(1, 1, 2)], "investor_id long, fund_a long, fund_b long")
    row = portfolio.return_covariance(pairs, returns(spark, {1: series, 2: {d: 0 for d in series}})).first()
    assert row["n_common"] == 80 and row["covariance"] == 0 and row["correlation"] is None


def test_covariance_over_common_days(spark):
    r = random.Random(3)
    by_fund = {fund: {d: r.gauss(0, 1) for d in r.sample(range(120), 90)} for fund in (1, 2, 3)} | {4: {7: 0.5}}
    pairs = spark.createDataFrame([(1, 1, 2), (2, 1, 2), (1, 2, 3), (1, 3, 3), (1, 1, 4), (1, 1, 5)],
                                  "investor_id long, fund_a long, fund_b long")
    got = {(x["fund_a"], x["fund_b"]): x for x in portfolio.return_covariance(pairs, returns(spark, by_fund)).collect()}
    assert len(got) == 5
    for (a, b), x in got.items():
        days = sorted(by_fund[a].keys() & by_fund.get(b, {}).keys())
        assert x["n_common"] == len(days)
        if len(days) < 20:
            assert x["covariance"] is None and x["correlation"] is None
            continue
        both = [[by_fund[f][d] for d in days] for f in (a, b)]
        assert abs(x["covariance"] - np.cov(*both)[0, 1]) < 1e-9 and abs(x["correlation"] - np.corrcoef(*both)[0, 1]) < 1e-9


def test_covariance_between_groups_of_funds(spark):
    r = random.Random(5)
    by_fund = {fund: {d: r.gauss(0, 1) for d in r.sample(range(60), 50)} for fund in range(12)}
    pairs = spark.createDataFrame([(1, a, b) for a in range(13) for b in range(a, 13)], "investor_id long, fund_a long, fund_b long")
    got = portfolio.return_covariance(pairs, returns(spark, by_fund), group_size=3).collect()
    assert len(got) == 91 == len({(x["fund_a"], x["fund_b"]) for x in got})
    for x in got:
        days = sorted(by_fund.get(x["fund_a"], {}).keys() & by_fund.get(x["fund_b"], {}).keys())
        assert x["n_common"] == len(days)
        if days:
            both = [[by_fund[x[f]][d] for d in days] for f in ("fund_a", "fund_b")]
            assert abs(x["covariance"] - np.cov(*both)[0, 1]) < 1e-9 and abs(x["correlation"] - np.corrcoef(*both)[0, 1]) < 1e-9
        else:
            assert x["covariance"] is None and x["correlation"] is None


def test_weights_exposures_and_breaches(spark):
    day = datetime.date(2024, 1, 31)
    book = spark.createDataFrame([(1, 10, day, 3.0), (1, 20, day, 1.0), (1, 30, day, 5.0), (2, 20, day, 0.0)],
                                 "investor_id long, fund_code long, as_of date, units double")
    closes = spark.createDataFrame([(10, datetime.date(2024, 1, 30), 2.0), (10, datetime.date(2024, 2, 1), 9.0), (20, day, 2.0)],
                                   "fund_code long, day date, close double")
    held = portfolio.weights(portfolio.valuation(book, closes))
    assert {(x["investor_id"], x["fund_code"]): (x["market_value"], x["weight"]) for x in held.collect()} == {
        (1, 10): (6.0, 0.75), (1, 20): (2.0, 0.25), (1, 30): (None, None), (2, 20): (0.0, None)}
    master = spark.createDataFrame([(10, "Growth", "Large", "USD"), (20, "Growth", None, "EUR")],
                                   "code long, style string, size string, currency string")
    sectors = spark.createDataFrame([(10, "Energy", 40.0), (20, "Energy", 20.0)], "code long, sector string, weight_pct double")
    exposure = portfolio.exposures(held, master, sectors)
    got = {(x["dimension"], x["dim_value"]): round(x["exposure"], 9) for x in exposure.collect()}
    assert got == {("style", "Growth"): 1.0, ("size", "Large"): 0.75, ("currency", "USD"): 0.75, ("currency", "EUR"): 0.25,
                   ("fund", "10"): 0.75, ("fund", "20"): 0.25, ("sector", "Energy"): 0.35}
    limits = [(1, 1, "sector", "Energy", None, 0.3, None), (2, 1, "size", "Small", 0.1, None, None), (3, 1, "style", "Growth", 0.5, 1.0, None),
              (4, 1, "fund", "10", 0.9, 0.1, None), (5, 1, "size", "Small", 0.1, None, datetime.datetime(2024, 1, 1))]
    limits = spark.createDataFrame(limits, "limit_id long, investor_id long, dimension string, dim_value string, "
                                   "min_weight double, max_weight double, valid_to timestamp_ntz")
    broken = {x["limit_id"]: x["status"] for x in portfolio.policy_breaches(exposure, limits).collect()}
    assert broken == {1: "above", 2: "below", 4: "invalid"}
