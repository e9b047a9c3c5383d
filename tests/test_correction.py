"""Column statistics and the corrected fund sheets against plain Python."""

import datetime as dt
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundprep.operators.correction import column_statistics
from fundprep.plans import funds as FS
from fundprep.plans.sheet_correction import NUMBERS, correct_sheets


def test_statistics_equal_plain_python(spark):
    r = random.Random(6)
    day = lambda i: dt.date(1969, 12, 1) + dt.timedelta(days=i)
    for n in (1, 2, 7, 50):
        rows = [(r.choice([None, r.gauss(0, 9), 3.0, -1.5]), day(r.randrange(60)), r.choice([None, "b", "é", "B"])) for _ in range(n)]
        rows.append((2.0, None, "b"))
        df = spark.createDataFrame([(*row, None) for row in rows], "number double, day date, text string, none double")
        numbers, days, texts = ([row[i] for row in rows if row[i] is not None] for i in range(3))
        mode = lambda some: min(some, key=lambda x: (-Counter(some)[x], x))
        columns = {c: F.col(c) for c in df.columns}
        for kind, number, date in [("mean", statistics.fmean(numbers), statistics.median_low(days)),
                                   ("median", statistics.median(numbers), statistics.median_low(days)),
                                   ("lower_median", statistics.median_low(numbers), statistics.median_low(days)),
                                   ("mode", mode(numbers), mode(days))]:
            got = column_statistics(df, columns, {"number": kind, "none": kind, "text": "mode",
                                                  "day": "mode" if kind == "mode" else "median"})
            assert abs(got["number"] - number) < 1e-12 and got["day"] == date
            assert got["text"] == mode(texts) and got["none"] is None


def test_statistics_that_a_column_cannot_have(spark):
    df = spark.createDataFrame([("a",)], "text string")
    for kind in ("median", "no such thing"):
        with pytest.raises(ValueError):
            column_statistics(df, {"text": F.col("text")}, {"text": kind})


def sheet(**cells):
    return tuple(cells.get(f"c{i}") for i in range(118))


def test_sheets_are_repaired_filled_and_flagged(spark):
    rows = [sheet(c0="1", c1="A", c3="2020-01-01", c6="growth", c13="1'000,5", c8="usd"),
            sheet(c0=None, c3="2020-02-30", c6=None, c13="x", c8="zzz", c11="-2"),
            sheet(c0="3", c3="2021-01-01", c6="growth", c13="10", c8="usd"),
            sheet(c0="3", c3="2021-01-01", c6="growth", c13="10", c8="usd")]
    schema = ", ".join(f"_c{i} string" for i in range(118))
    maps = spark.createDataFrame([("style", "growth", "Growth"), ("style", None, "Other"), ("currency", "usd", "USD")],
                                 "map_name string, from_value string, to_value string")
    got = correct_sheets(spark.createDataFrame(rows, schema), maps).collect()
    assert len(got) == 4
    first, bad = got[0], next(r for r in got if r["_c0"] is None)
    assert (first["_c13"], first["_c3"], first["_c6"], first["filled"]) == (1000.5, dt.date(2020, 1, 1), "Growth", ["_c11"])
    assert (bad["_c3"], bad["_c6"], bad["_c8"], bad["_c13"], bad["_c11"]) == (dt.date(2021, 1, 1), "Growth", "USD", 10.0, -2.0)
    assert bad["filled"] == ["_c3", "_c6", "_c8", "_c13"] and bad["_c7"] is None and bad["_c14"] is None
    chosen = correct_sheets(spark.createDataFrame(rows, schema), maps, {"_c13": "mean"}).filter("_c0 IS NULL").first()
    assert abs(chosen["_c13"] - 1020.5 / 3) < 1e-9


def test_all_sheets_keep_their_rows_and_have_no_gaps(spark, sf001):
    sheets = FS.sheets(spark, sf001)
    got = correct_sheets(sheets, FS.code_maps(spark, sf001))
    assert got.select("_c0").exceptAll(sheets.select("_c0")).count() == 0 and got.count() == sheets.count()
    assert got.dropna(subset=[*NUMBERS, "_c3", "_c6", "_c7", "_c8"]).count() == got.count()
