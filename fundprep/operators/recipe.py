"""Cleaning recipes: ordered steps applied to one table.

A step is a named ``DataFrame -> DataFrame`` function with default
settings. A recipe is an immutable list of steps with a priority. Running
several recipes sorts them by priority, highest first (ties keep list order),
and applies every step in turn, so a later step sees earlier outputs and, on
a shared output column, the lowest priority writes last.

Per-run setting maps override the built-in settings. They merge in the order
given, the last one winning, and never change the recipe itself. A key is
either a plain setting name (applies to every step that has it) or
``"step.setting"`` (applies to one step).

Every step is a lazy projection, so a whole recipe becomes one plan that
Catalyst collapses into a single ``Project`` over the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fundprep.operators.tables import next_version, read_current, write_table


@dataclass(frozen=True)
class Step:
    """One named cleaning step with default settings."""

    name: str
    fn: Callable[..., DataFrame]
    settings: Mapping[str, object] = field(default_factory=lambda: MappingProxyType({}))
    input_col: str | None = None
    output_col: str | None = None

    def resolve(self, overrides: Mapping[str, object]) -> dict[str, object]:
        resolved = dict(self.settings)
        for key, value in overrides.items():
            if "." in key:
                step, setting = key.split(".", 1)
                if step == self.name and setting in resolved:
                    resolved[setting] = value
            elif key in resolved:
                resolved[key] = value
        return resolved

    def __call__(self, df: DataFrame, overrides: Mapping[str, object] | None = None,
                 ) -> DataFrame:
        return self.fn(df, **self.resolve(overrides or {}))


def column_step(name: str, output_col: str, expr: Callable[..., Column],
                input_col: str | None = None, **settings: object) -> Step:
    """A step that writes ``expr(**settings)`` to ``output_col``: in place if
    the column exists (keeping its position), appended otherwise."""

    def apply(df: DataFrame, **resolved: object) -> DataFrame:
        return df.withColumn(output_col, expr(**resolved))

    return Step(name, apply, MappingProxyType(dict(settings)), input_col, output_col)


@dataclass(frozen=True)
class Recipe:
    """An immutable list of steps with a priority (higher runs first)."""

    steps: tuple[Step, ...]
    priority: int = 0
    name: str = ""

    def __init__(self, steps: Sequence[Step], priority: int = 0, name: str = ""):
        object.__setattr__(self, "steps", tuple(steps))
        object.__setattr__(self, "priority", priority)
        object.__setattr__(self, "name", name)


def staged_steps(recipes: Sequence[Recipe]) -> list[Step]:
    """All steps in run order: recipes by descending priority, ties in list
    order. A recipe listed twice runs twice."""
    ordered = sorted(enumerate(recipes), key=lambda ir: (-ir[1].priority, ir[0]))
    return [step for _, recipe in ordered for step in recipe.steps]


def merge_settings(overrides: Sequence[Mapping[str, object]]) -> dict[str, object]:
    merged: dict[str, object] = {}
    for o in overrides:
        merged.update(o)
    return merged


def run_recipes(df: DataFrame, recipes: Sequence[Recipe],
                overrides: Sequence[Mapping[str, object]] = ()) -> DataFrame:
    """Apply the recipes' steps to ``df`` in priority order."""
    steps = staged_steps(recipes)
    if not steps:
        raise ValueError("a recipe run needs at least one step")
    settings = merge_settings(overrides)
    for step in steps:
        df = step(df, settings)
    return df


def run_with_metrics(df: DataFrame, recipes: Sequence[Recipe],
                     overrides: Sequence[Mapping[str, object]] = (),
                     ) -> tuple[DataFrame, list[tuple[Step, Observation]]]:
    """Like ``run_recipes``, with an observation after every step: rows,
    non-NULL inputs and non-NULL outputs. All observations fill during the
    first action on the returned frame, in the same single pass."""
    steps = staged_steps(recipes)
    if not steps:
        raise ValueError("a recipe run needs at least one step")
    settings = merge_settings(overrides)
    observed = []
    for i, step in enumerate(steps, start=1):
        df = step(df, settings)
        obs = Observation(f"step_{i}_{step.name}")
        metrics = [F.count(F.lit(1)).alias("n_rows")]
        metrics.append(F.count(step.input_col).alias("n_in") if step.input_col
                       else F.lit(None).cast("long").alias("n_in"))
        metrics.append(F.count(step.output_col).alias("n_out") if step.output_col
                       else F.lit(None).cast("long").alias("n_out"))
        df = df.observe(obs, *metrics)
        observed.append((step, obs))
    return df, observed


def run_with_snapshots(df: DataFrame, recipes: Sequence[Recipe], snapshot_after: Mapping[str, str],
                       overrides: Sequence[Mapping[str, object]] = ()) -> DataFrame:
    """Like ``run_recipes``, storing the table after the named steps.

    ``snapshot_after`` maps a step name to a folder. After that step the table
    is written there and the run continues from the stored copy, which keeps the
    lineage short. A run that finds snapshots in these folders is taken for the
    repeat of a failed one: it begins after the last step that has one.
    """
    steps = staged_steps(recipes)
    if not steps:
        raise ValueError("a recipe run needs at least one step")
    spark, settings, done = df.sparkSession, merge_settings(overrides), 0
    for i, step in enumerate(steps, start=1):
        stored = read_current(spark, snapshot_after[step.name]) if step.name in snapshot_after else None
        if stored is not None:
            df, done = stored, i
    for step in steps[done:]:
        df = step(df, settings)
        if step.name in snapshot_after:
            df = write_table(df, next_version(spark, snapshot_after[step.name]))
    return df
