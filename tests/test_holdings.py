"""Companies behind funds, cheaper funds and orders, on small tables made up here."""

import random

from fundprep.plans import concentration, orders

SHEET = "_c0 string, _c1 string, _c2 string, _c39 string"
HELD = "investor_id long, fund_code long, weight double, market_value double"


def test_companies_are_one_whatever_their_case_and_spacing(spark):
    sheets = spark.createDataFrame([
        ("1", "A", None, "Nor  Corp: 10.00, nor corp : 5.00, Über AG: 1.00, : 3.00, Bad: x"),
        ("1", "A", None, "Nor  Corp: 10.00, nor corp : 5.00, Über AG: 1.00, : 3.00, Bad: x"),
        ("1", "B", None, "Unused: 99.00"), ("2'0", "A", "m", "NOR CORP: 50.00, Uber AG: 2.00"),
        ("30", "A", None, None), (None, "A", None, "Nobody: 1.00")], SHEET)
    held = spark.createDataFrame([(7, 1, 0.5, 1.0), (7, 20, 0.25, 1.0), (7, 30, 0.25, 1.0), (8, 20, None, None), (9, 20, -1.0, 1.0)], HELD)
    got = {(r["investor_id"], r["company"]): (round(r["exposure"], 12), r["n_funds"])
           for r in concentration.lookthrough_exposures(held, concentration.fund_companies(sheets)).collect()}
    assert got == {(7, "nor corp"): (0.2, 2), (7, "über ag"): (0.005, 1), (7, "uber ag"): (0.005, 1),
                   (9, "nor corp"): (-0.5, 1), (9, "uber ag"): (-0.02, 1)}


def funds(spark, rows):
    master = spark.createDataFrame([r[:4] for r in rows], "code long, style string, size string, currency string")
    return master, spark.createDataFrame([(r[0], r[4], r[5]) for r in rows], "fund_code long, ter decimal(6,3), entry_fee double")


def test_nobody_sells_more_than_held_and_allocations_add_up(spark):
    inf = float("inf")
    trades = [(1, 5, 2.9999999999), (2, 5, -7.2), (3, 5, -7.9), (4, 5, -3.0), (5, 5, 0.99), (6, 5, inf), (7, 5, None), (8, 5, -5.0),
              (1, 6, -0.5), (2, 7, 4.0), (9, 5, float("nan")), (10, 5, -5.0)]
    book = [(2, 5, 100.0), (3, 5, 4.9), (8, 5, -2.0), (1, 6, 9.0), (10, 5, 2.9999999999)]
    allocated = orders.allocations(spark.createDataFrame(trades, "investor_id long, fund_code long, trade_units double"),
                                   spark.createDataFrame(book, "investor_id long, fund_code long, units double"))
    assert {tuple(r) for r in allocated.collect()} == {(1, 5, 3), (2, 5, -7), (3, 5, -4), (2, 7, 4), (10, 5, -3)}
    assert {tuple(r) for r in orders.fund_orders(allocated).collect()} == {(5, 1, 3, 3, 14, -11), (7, 1, 0, 4, 0, 4)}
