"""Column functions against hand-checked vectors (NULL, empty and odd text
included)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundprep.functions import numbers as N
from fundprep.functions.recode import recode
from fundprep.functions.text import contains_digit, title_fold


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


TITLE_CASES = [
    ("MAXIS TOPIX Core 30 ETF", 3, "Maxis Topix Core 30 ETF"),
    ("MAXIS TOPIX Core 30 ETF", 0, "Maxis Topix Core 30 Etf"),
    ("iShares CSI300 of", 3, "Ishares CSI300 of"),
    ("FTSE/JSE J-REIT (TSE", 3, "Ftse/Jse J-Reit (Tse"),
    ("O'NEIL'S", 3, "O'Neil'S"),
    ("ÉCOLE ÜBER", 3, "École Über"),
    ("FUND OF FUND", 3, "Fund OF Fund"),
    ("ALPHA  BETA ", 3, "Alpha  Beta "),
    ("AREA²", 3, "Area²"),
    ("iCore 50 ETF", 3, "Icore 50 ETF"),
    ("", 3, ""),
    (None, 3, None),
]


@pytest.mark.parametrize("text,cap,expected", TITLE_CASES)
def test_title_fold(spark, text, cap, expected):
    got = one_col(spark, [text]).select(title_fold("v", cap).alias("x")).first()["x"]
    assert got == expected


def test_title_fold_is_idempotent_and_keeps_words(spark):
    rows = ["FTSE/JSE J-REIT (TSE", "ALPHA  BETA ", "x  y", " lead", "ÉCOLE ÜBER  ²"]
    df = one_col(spark, rows).select("v", title_fold("v", 3).alias("once"))
    df = df.select("v", "once", title_fold("once", 3).alias("twice"))
    for r in df.collect():
        assert r["once"] == r["twice"]
        assert r["once"].split(" ") and len(r["once"].split(" ")) == len(r["v"].split(" "))


def test_title_fold_rejects_empty_separator():
    with pytest.raises(ValueError):
        title_fold("v", 3, "")


def test_contains_digit(spark):
    got = [r[0] for r in one_col(spark, ["abc1", "AREA²", "", None, "٣"]).select(
        contains_digit("v")).collect()]
    assert got == [True, False, False, None, True]


DECIMAL_CASES = [
    ("1321", "'", ".", Decimal("1321.0000")),
    ("1'234.50", "'", ".", Decimal("1234.5000")),
    ("1.234,56", ".", ",", Decimal("1234.5600")),
    ("1.5", "'", ",", None),
    ("1.2.3", "'", ".", None),
    ("1e3", "'", ".", None),
    (" 1", "'", ".", None),
    (".5", "'", ".", Decimal("0.5000")),
    ("5.", "'", ".", Decimal("5.0000")),
    ("-0.25", "'", ".", None),
    ("1'2'", "'", ".", Decimal("12.0000")),
    ("12%", "%", ".", Decimal("12.0000")),
    ("'", "'", ".", None),
    ("", "'", ".", None),
    (None, "'", ".", None),
    ("1.00005", "'", ".", Decimal("1.0001")),
    ("999999.99995", "'", ".", None),
    ("1'000'000", "'", ".", None),
    ("12\n", "'", ".", None),
]


@pytest.mark.parametrize("text,group,mark,expected", DECIMAL_CASES)
def test_parse_decimal(spark, text, group, mark, expected):
    got = one_col(spark, [text]).select(
        N.parse_decimal("v", 10, 4, group, mark).alias("x")).first()["x"]
    assert got == expected


def test_parse_decimal_round_trip(spark):
    values = [Decimal("5970000.0"), Decimal("0.1"), Decimal("12345678901234567.8")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,1)")
    text = F.regexp_replace(F.format_number("v", 1), ",", "'")
    got = df.select("v", N.parse_decimal(text, 18, 1, "'", ".").alias("x")).collect()
    assert all(r["v"] == r["x"] for r in got)


def test_parse_with_column_formats(spark):
    df = spark.createDataFrame([("1.234,5", ".", ","), ("1'234.5", "'", "."), ("1e3", "", ".")],
                               "v string, g string, m string")
    got = [r[0] for r in df.select(N.normalize_number("v", F.col("g"), F.col("m"))).collect()]
    assert got == ["1234.5", "1234.5", None]


def test_truncate_to_int(spark):
    vals = ["12.7", "12", " 12", "-1", "1'000", "3000000000", None, "12."]
    got = [r[0] for r in one_col(spark, vals).select(N.truncate_to_int("v")).collect()]
    assert got == [12, 12, None, None, None, None, None, None]


@pytest.mark.parametrize("values,expected", [
    (["1234.5", "0.125", "x"], (7, 3)),
    (["007", "1.50"], (5, 2)),
    (["1", ".5"], (2, 1)),
    ([None, "x"], (10, 0)),
])
def test_measured_shape(spark, values, expected):
    from fundprep.operators.infer import measure_shape
    df = one_col(spark, values).withColumn("n", N.normalize_number("v"))
    p, s, _ = measure_shape(df, "n")
    assert (p, s) == expected


def test_shape_over_38_fails():
    with pytest.raises(ValueError):
        N.shape_from_digits(30, 10)


def test_recode_modes(spark):
    df = one_col(spark, ["F", "f", None])
    mapping = {"F": "Filled", None: "Unknown"}
    got = [r[0] for r in df.select(recode("v", mapping, "null")).collect()]
    assert got == ["Filled", None, "Unknown"]
    got = [r[0] for r in df.select(recode("v", mapping, "keep")).collect()]
    assert got == ["Filled", "f", "Unknown"]
    with pytest.raises(Exception, match="unmapped value 'f'"):
        df.select(recode("v", mapping, "error").alias("x")).collect()
    with pytest.raises(Exception, match="unmapped value NULL"):
        one_col(spark, [None]).select(recode("v", {"F": "Filled"}, "error").alias("x")).collect()
    got = one_col(spark, ["F"]).select(recode("v", {"F": None})).first()[0]
    assert got is None


def test_recode_requires_mapping():
    with pytest.raises(ValueError):
        recode("v", None)
