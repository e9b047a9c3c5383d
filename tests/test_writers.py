"""Writes that are repeated or broken off, on small tables made up here."""

import datetime
import os

import pytest

from fundprep.operators import recipe, tables
from fundprep.plans import quotes as Q
from test_quotes import frames

DATABASE = "jdbc:derby:memory:writers;create=true"


def test_upsert_after_a_broken_off_write(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "id long, rev int, name string")
    tables.upsert_versioned(spark, rows, path, ["id"], ["rev"])
    broken = tables.version_path(path, 2)
    os.makedirs(broken)
    newer = spark.createDataFrame([(2, 2, "c"), (1, 0, "old")], "id long, rev int, name string")
    tables.upsert_versioned(spark, newer, path, ["id"], ["rev"])
    got = tables.read_current(spark, path).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, 1, "a"), (2, 2, "c")]
    assert os.listdir(broken) == []


def test_loading_a_feed_twice_changes_nothing(spark, tmp_path):
    raw, formats, _ = frames(spark)
    path = str(tmp_path)
    seen = []
    for _ in range(2):
        loaded = Q.load_quote_feed(spark, raw, formats, path)
        refused = Q.refused_quotes(spark, path)
        seen.append((sorted(map(str, loaded.collect())), sorted(map(str, refused.collect()))))
    assert seen[0] == seen[1] and seen[0][0] and seen[0][1]


def test_only_months_with_new_rows_are_written_again(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "id long, at timestamp_ntz, rev int"
    day = lambda month: datetime.datetime(2024, month, 5)

    def upsert(*rows):
        tables.upsert_months(spark, spark.createDataFrame(rows, schema), path, schema, ["id", "at"], ["rev"], "at")

    upsert((1, day(1), 1), (1, day(2), 1), (1, None, 1))
    upsert((1, day(2), 2), (2, day(2), 1), (1, day(3), 1))
    upsert((1, day(2), 1))
    os.makedirs(tables.version_path(path, 4) + "/month=202401")  # left by a write that broke off
    versions = {month: folder.split("/")[-2] for month, folder in tables.month_folders(spark, path).items()}
    assert versions == {0: "v=00000001", 202401: "v=00000001", 202402: "v=00000003", 202403: "v=00000002"}
    got = {tuple(r) for r in tables.read_months(spark, path, schema).collect()}
    assert got == {(1, None, 1), (1, day(1), 1), (1, day(2), 2), (2, day(2), 1), (1, day(3), 1)}
    upsert((3, day(1), 1))
    assert tables.read_months(spark, path, schema, {202401}).count() == 2


def test_a_failed_run_goes_on_from_its_last_snapshot(spark, tmp_path):
    ran, fails = [], [True]

    def step(name):
        def run(df):
            if name == "last" and fails:
                raise RuntimeError(fails.pop())
            ran.append(name)
            return df.withColumn(name, df["id"] + len(ran))
        return recipe.Step(name, run)

    steps = [recipe.Recipe([step("first"), step("second"), step("last")])]
    folders = {"first": str(tmp_path / "a"), "second": str(tmp_path / "b")}
    rows = spark.range(2)
    with pytest.raises(RuntimeError):
        recipe.run_with_snapshots(rows, steps, folders)
    got = recipe.run_with_snapshots(rows, steps, folders)
    assert ran == ["first", "second", "last"]
    assert sorted(tuple(r) for r in got.collect()) == [(0, 1, 2, 3), (1, 2, 3, 4)]
