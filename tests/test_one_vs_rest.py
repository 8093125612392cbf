"""One-against-the-rest logistic fits against NumPy, and their error on data without a best fit."""

from __future__ import annotations

import numpy as np
import pytest

from labelscope.operators.logistic import NoUniqueFitError, fit_one_vs_rest


def _table(spark, x, y):
    rows = [([float(v) for v in r], int(c)) for r, c in zip(x, y)]
    return spark.createDataFrame(rows, "features array<double>, label int").repartition(4)


def _loss(x, y, w):
    return np.logaddexp(0, np.where(y, -1, 1) * (x @ w)).mean()


def test_every_class_reaches_the_best_likelihood(spark):
    draw = np.random.default_rng(3)
    x = draw.standard_normal((900, 4)) * [1, 100, 0.01, 1] + [0, 37, 0, 0]
    x[:, 3] = 0
    y = (x[:, :3] / [1, 100, 0.01] @ draw.standard_normal((3, 5)) + draw.gumbel(size=(900, 5))).argmax(1)
    got = fit_one_vs_rest(_table(spark, x, y), range(5), unique=True)
    for c, w in got.items():
        assert w[3] == 0
        p = 1 / (1 + np.exp(-x @ w))
        slope = (x[:, :3] * ((y == c) - p)[:, None]).sum(0) / np.abs(x[:, :3]).sum(0)
        assert np.abs(slope).max() < 1e-9


def test_separated_class_comes_near_the_limit(spark):
    x = np.array([[1, v] for v in range(-20, 21)])
    y = x[:, 1] > 4
    got = fit_one_vs_rest(_table(spark, x, y), [1])[1]
    assert _loss(x, y, got) < 1e-6
    with pytest.raises(NoUniqueFitError):
        fit_one_vs_rest(_table(spark, x, y), [1], unique=True)


@pytest.mark.parametrize("case", ["collinear", "one class", "separated but for a tie", "no rows"])
def test_no_single_best_fit_is_an_error(spark, case):
    draw = np.random.default_rng(4)
    x, y = draw.standard_normal((200, 2)), draw.random(200) < 0.5
    if case == "collinear":
        x = np.column_stack([x, x[:, 0] * 3 - x[:, 1]])
    if case == "one class":
        x, y = np.abs(x), np.ones(200, bool)
    if case == "separated but for a tie":
        x = np.column_stack([np.ones(200), np.repeat([-1, 0, 0, 1], 50)])
        y = np.repeat([0, 0, 1, 1], 50)
    if case == "no rows":
        x, y = x[:0], y[:0]
    with pytest.raises(NoUniqueFitError):
        fit_one_vs_rest(_table(spark, x, y), [1], unique=True)


def test_far_but_finite_weights_are_found(spark):
    """One row in 2,000 keeps the classes from being separated."""
    x = np.column_stack([np.ones(2000), np.repeat([-1.0, 1.0], 1000)])
    y = np.repeat([0, 1], 1000)
    y[0], y[-1] = 1, 0
    w = fit_one_vs_rest(_table(spark, x, y), [1], unique=True)[1]
    assert w == pytest.approx([0, np.log(999)], abs=1e-6)
