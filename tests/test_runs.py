"""Runs that break off and go on, with failures made up for the tests."""

import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fundprep.operators.runs import continue_run, run_report
from fundprep.plans.portfolio_run import portfolio_run, portfolio_stages, run_folder


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_run_goes_on_after_the_last_complete_stage(spark, tmp_path):
    built = []

    def stage(name, change):
        def build(tables):
            built.append(name)
            return change(tables)
        return name, build

    numbers = stage("numbers", lambda t: spark.range(100, numPartitions=4))
    squares = stage("squares", lambda t: t["numbers"].selectExpr("id", "id * id AS square"))
    late = F.when(F.col("id") == 99, F.raise_error(F.lit("broken here"))).otherwise(F.col("square"))
    broken = stage("squares", lambda t: squares[1](t).withColumn("square", late))
    total = stage("total", lambda t: t["squares"].agg(F.sum("square").alias("total")))
    run = str(tmp_path / "run")
    for _ in range(2):
        with pytest.raises(PySparkException, match="broken here"):
            continue_run(spark, run, [numbers, broken, total])
    tables = continue_run(spark, run, [numbers, squares, total])
    assert tables["total"].first()["total"] == sum(i * i for i in range(100))
    assert built.count("numbers") == 1 and built.count("total") == 1
    report = run_report(spark, run, ["numbers", "squares", "total"]).orderBy("stage_no")
    assert [tuple(r) for r in report.collect()] == [(1, "numbers", 100, 1), (2, "squares", 100, 3), (3, "total", 1, 3)]
    before = files(run)
    continue_run(spark, run, [numbers, broken, total])
    assert files(run) == before


def test_continued_portfolio_run_equals_one_that_never_failed(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    names = [f"{kind}-{uuid.uuid4().hex}" for kind in ("whole", "broken")]
    whole = portfolio_run(spark, base, names[0])
    stages = portfolio_stages(spark, base)

    def fail(tables):
        raise RuntimeError("made up to break the run")

    with pytest.raises(RuntimeError):
        continue_run(spark, run_folder(spark, names[1]), [*stages[:4], (stages[4][0], fail), *stages[5:]])
    continued = portfolio_run(spark, base, names[1])
    assert list(continued) == [name for name, _ in stages]
    for name, table in continued.items():
        numbers = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in table.dtypes]
        ours, theirs = table.select(*numbers), whole[name].select(*numbers)
        assert ours.exceptAll(theirs).count() == 0 and theirs.exceptAll(ours).count() == 0
