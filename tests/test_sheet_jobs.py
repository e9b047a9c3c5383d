"""Fund sheet, recipe and profile jobs on small tables made up here."""

import datetime as dt

import pytest
from tables import rows, sheet, written

from fundprep.plans import analytics, funds

MAPS = [("style", "Growth", "G"), ("style", None, "none"), ("size", "Large", "L"), ("gender", "Male", "M"), ("gender", "Female", "F"),
        ("gender", "male", "M"), ("risk_class", "1", "Low"), ("currency", "usd", "USD")]
SHEETS = [
    sheet(c0="1'000", c1="ALPHA  FUND/x", c3="2020-01-31", c6="Growth", c7="Large", c8=" usd", c13="10.5", c17="12.345", c18="-1", c37="1'000.25", c38="1.25",
          c39="Nor: Corp: 10.00, Uber AG, Bad: x"),
    sheet(c0="1'000", c1="ALPHA  FUND/x", c3="2020-01-31", c6="Growth", c7="Large", c8=" usd", c13="10.5", c17="12.345", c18="-1", c37="1'000.25", c38="1.25",
          c39="Nor: Corp: 10.00, Uber AG, Bad: x"),
    sheet(c0="2", c1="b 50", c3="2020-02-30", c6="Odd", c8="EUR", c13="-3", c37=".5", c38="12.5"),
    sheet(c0=None, c1=None, c6=" Growth ", c13="x", c38="1,5"),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return written(spark, tmp_path_factory.mktemp("sheets") / "in", fund_sheets=SHEETS, code_maps=MAPS)


def test_column_steps(spark, base):
    df = funds.derive_column_job(spark, base)
    assert rows(df, df["fields"][8], "yield_pct") == rows(spark.createDataFrame(
        [("USD", "1.25"), ("USD", "1.25"), ("EUR", None), (None, None)], "a string, b string"))
    assert rows(funds.recipe_apply_job(spark, base)) == sorted([("ALPHA  FUND/x", "Alpha Fund/X", "G")] * 2 + [("b 50", "b 50", None), (None, None, None)], key=repr)
    assert rows(funds.recipe_priority_job(spark, base)) == sorted([(" usd", "USD", "ALPHA  FUND/x")] * 2 + [("EUR", "EUR", "b 50"), (None,) * 3], key=repr)
    assert rows(funds.step_metrics_job(spark, base)) == [("1", "style", "4", "4", "2"), ("2", "code", "4", "3", "3"), ("3", "yield", "4", "4", "2")]


def test_measured_types(spark, base):
    shapes = {r[0]: r[1:] for r in rows(funds.decimal_multi_job(spark, base))}
    assert shapes["_c13"] == ("decimal(3,1)", "4", "3") and shapes["_c17"] == ("decimal(5,3)", "2", "2")
    assert shapes["_c18"] == ("decimal(1,0)", "2", "2") and shapes["_c19"] == ("decimal(10,0)", "0", "0")
    types = {r[0]: r[1:] for r in rows(funds.auto_schema_job(spark, base))}
    assert types["_c17"] == ("decimal(5,3)", "2") and types["_c13"] == ("string", "4") and types["_c3"] == ("string", "3")
    assert types["_c116"] == ("string", "0") and len(types) == 118


def test_missing_values_are_filled_and_flagged(spark, base):
    assert rows(funds.auto_correct_job(spark, base)) == sorted(
        [("1'000", "Growth", "False", "10.5", "False")] * 2 + [("2", "Odd", "False", "-3.0", "False"), (None, "Growth", "False", "6.0", "True")], key=repr)


def test_typed_load_fills_all_but_identifiers(spark, base, tmp_path):
    got = {r["_c1"]: r for r in analytics.fund_sheet_typed_load(spark, base, str(tmp_path / "out")).collect()}
    assert str(got["b 50"]["_c17"]) == "12.345" and got[None]["_c0"] is None and got[None]["_c1"] is None
    assert got[None]["_c8"] == " usd" and got[None]["n_filled"] > 0 and got[None]["_c39"] is None


def test_unpivoted_holdings_and_sectors(spark, base):
    assert rows(funds.holdings_explode_job(spark, base)) == [
        ("1'000", "1", "Nor: Corp", "10.00"), ("1'000", "2", "Uber AG", None), ("1'000", "3", "Bad", None)]
    assert rows(funds.sector_weights_long_job(spark, base)) == [("1000", "Basic Materials", "12.35"), ("1000", "Consumer Cyclical", "-1.00")]
    assert rows(funds.style_size_summary_job(spark, base)) == [("G", "L", "1", "1000.3", "0"), (None, None, "1", "0.5", "0")]


def test_rows_repeat_only_if_all_cells_do(spark):
    df = spark.createDataFrame([("a", None, "x"), (None, "a", "x"), ("a", None, "x"), ("a", "", "x"), ("a", None, None)], "a string, b string, c string")
    assert rows(funds.distinct_rows(df, "a")) == [("a",), ("a",), ("a",), (None,)]
