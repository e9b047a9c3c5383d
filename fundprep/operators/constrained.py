"""Weights closest to current holdings under policy limits, for one
investor.

Runs inside a co-grouped ``applyInPandas`` task (one investor's book and
limits). The feasible set is the intersection of the simplex (long-only,
fully invested) with the limits' half-spaces: a bound on one fund's weight,
or on an exposure ``a'w`` where ``a`` marks the funds of a style, size or
currency, or holds their sector fractions. Dykstra's alternating projections
converge to the Euclidean projection of the current weights onto that set.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd

from fundprep.operators.minvar import project_to_simplex

OUTPUT_SCHEMA = ("investor_id long, fund_code long, current_weight double, weight double, "
                 "max_violation double, feasible boolean, status string")
TOLERANCE = 1e-6


def halfspaces(book: pd.DataFrame, limits: pd.DataFrame) -> list[tuple[np.ndarray, float]]:
    """Constraints ``a'w <= b`` from the limits. Where the book holds nothing of
    what a limit is about, ``a`` is zero, and a minimum can't be met."""
    out = []
    funds = book["fund_code"].astype("int64").to_numpy()
    sectors = [json.loads(s) if isinstance(s, str) else {} for s in book["sectors"]]
    for lim in limits.itertuples(index=False):
        lo, hi = lim.min_weight, lim.max_weight
        lo = None if lo is None or pd.isna(lo) else float(lo)
        hi = None if hi is None or pd.isna(hi) else float(hi)
        if lo is not None and hi is not None and lo > hi:
            continue
        if lim.dimension == "fund":
            if not str(lim.dim_value).isdigit():
                continue
            a = (funds == int(lim.dim_value)).astype(float)
        elif lim.dimension in ("style", "size", "currency"):
            a = (book[lim.dimension].to_numpy() == lim.dim_value).astype(float)
        elif lim.dimension == "sector":
            a = np.array([s.get(lim.dim_value, 0.0) or 0.0 for s in sectors], dtype=float)
        else:
            continue
        if hi is not None:
            out.append((a, hi))
        if lo is not None:
            out.append((-a, -lo))
    return out


def contradict(cons: list[tuple[np.ndarray, float]], pulls: np.ndarray) -> bool:
    """Whether the constraints, weighted by ``pulls``, exclude every portfolio:
    their weighted left side is at least its smallest component."""
    left = sum(p * a for p, (a, _) in zip(pulls, cons))
    return left.min() - sum(p * b for p, (_, b) in zip(pulls, cons)) > 1e-9 * pulls.sum()


def on_active(x: np.ndarray, cons: list[tuple[np.ndarray, float]], near: np.ndarray, pulls: np.ndarray,
              ) -> np.ndarray | None:
    """The exact portfolio closest to ``x``, if the funds that ``near`` holds and the
    constraints with ``pulls`` are those that decide it; else None. What is returned
    meets all optimality conditions."""
    held = near > 1e-9
    active = [i for i, pull in enumerate(pulls) if pull > 1e-9]
    left = np.array([np.ones_like(x)] + [cons[i][0] for i in active])
    right = np.array([1.0] + [cons[i][1] for i in active])
    inside = left[:, held]
    prices = np.linalg.lstsq(inside @ inside.T, inside @ x[held] - right, rcond=None)[0]
    moved = x - prices @ left
    exact = np.where(held, moved, 0.0)
    kept = (exact.min() >= 0 and prices[1:].min(initial=0.0) >= 0 and moved[~held].max(initial=0.0) <= 1e-12
            and abs(exact.sum() - 1) < 1e-10 and all(a @ exact <= b + 1e-10 for a, b in cons))
    return exact if kept else None


def closest_weights(x: np.ndarray, cons: list[tuple[np.ndarray, float]], max_cycles: int = 20_000,
                    ) -> tuple[np.ndarray, str]:
    """The portfolio closest to ``x`` that meets ``cons``, and how it ended:
    ``optimal``, ``infeasible`` (proven) or ``not converged``.

    The projections alone may need thousands of cycles for the last digits. So every
    few cycles the funds held and constraints met by then are solved exactly."""
    start = x
    to_simplex, pulls = np.zeros_like(x), np.zeros(len(cons))
    for cycle in range(1, max_cycles + 1):
        y = x + to_simplex
        x = portfolio = project_to_simplex(y)
        moved = np.abs(y - x - to_simplex).max()
        to_simplex = y - x
        for i, (a, b) in enumerate(cons):
            y = x + pulls[i] * a
            pull = max(0.0, (a @ y - b) / (a @ a))
            x = y - pull * a
            moved = max(moved, abs(pull - pulls[i]))
            pulls[i] = pull
        if moved < 1e-10:
            return portfolio, "optimal"
        if cycle % 10 == 0 and (exact := on_active(start, cons, portfolio, pulls)) is not None:
            return exact, "optimal"
        if cycle % 50 == 0 and contradict(cons, pulls):
            return portfolio, "infeasible"
    return portfolio, "not converged"


def solve_investor(book: pd.DataFrame, limits: pd.DataFrame) -> pd.DataFrame:
    if book.empty:
        return pd.DataFrame(columns=OUTPUT_SCHEMA_COLUMNS)
    current = book["weight"].to_numpy(dtype=float)
    cons = halfspaces(book, limits)
    w, status = closest_weights(current, [(a, b) for a, b in cons if a.any()])
    if any(b < 0 and not a.any() for a, b in cons):
        status = "infeasible"
    violation = max([0.0, abs(w.sum() - 1.0), float(max(0.0, -w.min()))]
                    + [float(a @ w - b) for a, b in cons])
    return pd.DataFrame({"investor_id": book["investor_id"].astype("int64"),
                         "fund_code": book["fund_code"].astype("int64"),
                         "current_weight": current, "weight": w,
                         "max_violation": violation, "feasible": violation <= TOLERANCE, "status": status})


OUTPUT_SCHEMA_COLUMNS = ["investor_id", "fund_code", "current_weight", "weight",
                         "max_violation", "feasible", "status"]
