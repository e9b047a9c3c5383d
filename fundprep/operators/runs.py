"""Runs of several stages that store each stage's table and can be continued.

A run is a folder with one folder per stage, and in it one version per attempt
that wrote it. A stage is complete if one of its versions is. Starting the run
again reads complete stages and goes on with the first one that isn't; what a
broken-off write left behind is neither read nor touched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fundprep.operators.tables import version_path, versions, write_table

#: Makes a stage's table from those of the stages before it, by name.
Build = Callable[[dict[str, DataFrame]], DataFrame]


def continue_run(spark: SparkSession, run_dir: str, stages: Sequence[tuple[str, Build]]) -> dict[str, DataFrame]:
    """Complete the run at ``run_dir``; returns the stored table of every stage.
    Later stages read the stored tables of earlier ones. Nothing is written if the
    run was complete. Only one caller may continue a run at a time."""
    folders = [stage_dir(run_dir, i, name) for i, (name, _) in enumerate(stages, start=1)]
    attempt = 1 + max((v for folder in folders for v in versions(spark, folder, committed=False)), default=0)
    tables: dict[str, DataFrame] = {}
    for folder, (name, build) in zip(folders, stages):
        done = versions(spark, folder)
        tables[name] = (spark.read.parquet(version_path(folder, done[-1])) if done
                        else write_table(build(dict(tables)), version_path(folder, attempt)))
    return tables


def run_report(spark: SparkSession, run_dir: str, names: Sequence[str]) -> DataFrame:
    """The complete stages of a run: ``stage_no``, ``stage``, ``n_rows`` and the
    ``attempt`` that completed it."""
    rows = []
    for i, name in enumerate(names, start=1):
        folder = stage_dir(run_dir, i, name)
        for attempt in versions(spark, folder)[-1:]:
            rows.append((i, name, spark.read.parquet(version_path(folder, attempt)).count(), attempt))
    return spark.createDataFrame(rows, "stage_no int, stage string, n_rows bigint, attempt int")


def stage_dir(run_dir: str, number: int, name: str) -> str:
    return f"{run_dir.rstrip('/')}/{number:02d}-{name}"
