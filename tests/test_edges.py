"""Odd input to files, documents and fund sheets, made up for these tests."""

import datetime
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from fundprep.operators import infer, ml, recipe
from fundprep.plans import analytics, funds, landing
from fundprep.sources import files


def test_empty_tables_have_a_type_for_every_column(spark):
    empty = spark.createDataFrame([], "a string, b string")
    types = {r["column_name"]: (r["type_name"], r["n_non_null"]) for r in infer.column_types(empty, ["a", "b"]).collect()}
    assert types == {"a": ("string", 0), "b": ("string", 0)}
    assert infer.decimal_shapes(empty, ["a", "b"]).count() == 2


def test_fund_sheet_checks(spark):
    rows = [("1'000", "2020-01-31", "G"), ("12345678901234567890", "2020-01-31", None), ("1.5", "2020-02-30", "?"),
            (None, "2020-01-31", "G")]
    styles = spark.createDataFrame([("G",), (None,)], "from_value string")
    got = funds.fund_sheet_checks(spark.createDataFrame(rows, "_c0 string, _c3 string, _c6 string"), styles)
    assert {r["_c0"]: (r["reason"], r["n_failed"]) for r in got.collect()} == {
        "1'000": (None, 0), "12345678901234567890": (None, 0), "1.5": ("code", 3), None: ("code", 1)}


def test_odd_file_names_are_read(spark, tmp_path):
    names = ["x[1].csv", "a b.csv", "c+d%20.csv", "e{f}.csv"]
    for name in names:
        (tmp_path / name).write_text(f"{name},1\n")
    _, loaded = files.gated_ingest(spark, str(tmp_path), 2)
    assert sorted((r["file_path"], r["_c0"]) for r in loaded.collect()) == sorted((n, n) for n in names)


def test_forecast_uses_the_whole_history(spark):
    start = datetime.date(2024, 1, 1)
    steady = [(1, start + datetime.timedelta(days=d), math.exp(0.01 * d)) for d in range(200)]
    rows = steady + [(2, start, 1.0), (2, start + datetime.timedelta(days=1), 2.0), (3, start, 1.0)]
    got = analytics.return_forecast(spark.createDataFrame(rows, "fund_code long, day date, close double"))
    got = {r["fund_code"]: r for r in got.collect()}
    assert got[1]["n_returns"] == 199 and abs(got[1]["forecast_return"] - math.expm1(0.2)) < 1e-9
    assert got[2]["low_1sd"] is None and 3 not in got


def test_steps_run_before_the_load_is_written(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("1'234.5,name\n,other\n")
    steps = [recipe.Recipe([recipe.column_step("upper", "upper", lambda: F.upper("_c1")),
                            recipe.column_step("fill", "_c0", lambda: F.coalesce("_c0", F.lit("7")))])]
    got = landing.fund_sheet_load(spark, str(tmp_path / "in"), str(tmp_path / "out"), steps).collect()
    assert {(r["fields"][0], float(r["_t0"]), r["upper"]) for r in got} == {("1'234.5", 1234.5, "NAME"), ("7", 7.0, "OTHER")}


def test_stages_with_a_stored_dictionary(spark, tmp_path):
    words = spark.createDataFrame([("a", "x"), (None, "none"), ("gone", None)], "from_value string, to_value string")
    words.write.parquet(str(tmp_path / "words"))
    rows = spark.createDataFrame([("a", "1.25"), (None, "10"), ("b", None), ("gone", "?")], "key string, number string")
    mapper = ml.ValueMapper(inputCol="key", dictionary=str(tmp_path / "words")).setOutputCol("value").setOnMissing("keep")
    parser = ml.DecimalParser(inputCol="number", outputCol="parsed").setScale(1)
    assert (mapper.getOnMissing(), parser.getScale(), parser.getDecimalMark()) == ("keep", 1, ".")
    Pipeline(stages=[mapper, parser]).fit(rows).write().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    got = {r["key"]: (r["value"], r["parsed"] and float(r["parsed"])) for r in loaded.transform(rows).collect()}
    assert got == {"a": ("x", 1.3), None: ("none", 10.0), "b": ("b", None), "gone": (None, None)}
    assert loaded.stages[1].getPrecision() == 3
