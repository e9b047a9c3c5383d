"""Portfolio solvers on small books made up here."""

import numpy as np
import pandas as pd
import pytest

from fundprep.operators import constrained


def solved(weights, limits):
    book = pd.DataFrame({"investor_id": 1, "fund_code": range(1, len(weights) + 1), "weight": weights,
                         "style": ["Growth", "Value", "Value"], "size": "Large", "currency": "USD", "sectors": None})
    limits = pd.DataFrame(limits, columns=["dimension", "dim_value", "min_weight", "max_weight"])
    out = constrained.solve_investor(book, limits)
    return out["weight"].tolist(), bool(out["feasible"][0]), out["status"][0]


def test_limits_are_kept():
    weights, feasible, status = solved([0.6, 0.3, 0.1], [("fund", "1", None, 0.4), ("fund", "3", 0.2, None)])
    assert np.allclose(weights, [0.4, 0.4, 0.2], atol=1e-6) and feasible and status == "optimal"


def test_limits_are_met_exactly_after_a_few_cycles():
    # at most 0.4 in the first fund, at least 0.35 in the last two
    cons = [(np.array([1.0, 0.0, 0.0, 0.0]), 0.4), (np.array([0.0, 0.0, -1.0, -1.0]), -0.35)]
    weights, status = constrained.closest_weights(np.array([0.6, 0.3, 0.1, 0.0]), cons, max_cycles=20)
    assert status == "optimal" and np.allclose(weights, [0.4, 0.25, 0.225, 0.125], atol=1e-12)


def test_limits_that_exclude_each_other():
    weights, feasible, status = solved([0.6, 0.3, 0.1], [("style", "Value", None, 0.3), ("fund", "1", None, 0.4)])
    assert not feasible and status == "infeasible" and abs(sum(weights) - 1) < 1e-9


def test_a_minimum_on_something_not_held_cannot_be_met():
    assert solved([0.6, 0.3, 0.1], [("fund", "99", 0.1, None)])[1:] == (False, "infeasible")
    assert solved([0.6, 0.3, 0.1], [("fund", "99", None, 0.1)])[1:] == (True, "optimal")
