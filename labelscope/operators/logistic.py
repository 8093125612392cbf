"""Logistic regression for one class against the rest, for all classes in the same passes.

Newton's method: each pass over the rows sums, in every task, the
log-likelihood, gradient and curvature of all classes by matrix products, so
39 models cost hardly more than one. The driver sees a few numbers per class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 100
#: Gain in mean log-likelihood that one more step promises, below which a fit is done.
DONE = 1e-11
#: The same, where the gain can no longer be told from rounding.
EXHAUSTED = 1e-16
#: Least eigenvalue of the curvature, scaled to unit diagonal, that counts as full rank.
FULL_RANK = 1e-12


class NoUniqueFitError(ValueError):
    """No single finite set of weights is best: features are collinear or separate the classes."""


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1), batch.column("y").to_numpy()


def _sums(rows: DataFrame, of_batch: Callable[[np.ndarray, np.ndarray], np.ndarray], best: Callable = F.sum) -> np.ndarray:
    """Add up (or combine by ``best``) the vectors that ``of_batch`` makes of features and labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [of_batch(x, y) for x, y in _matrices(batches)]
        if parts:
            whole = np.sum(parts, 0) if best is F.sum else np.max(parts, 0)
            yield pa.record_batch([pa.array([whole])], ["part"])

    parts = rows.mapInArrow(run, "part array<double>").select(F.posexplode("part").alias("at", "value"))
    total = parts.groupBy("at").agg(best("value").alias("value")).toPandas()
    return total.sort_values("at")["value"].to_numpy()


def _scaled(curvature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale to unit diagonal: (scaled matrix, scale)."""
    scale = 1 / np.sqrt(np.maximum(np.diag(curvature), np.finfo(float).tiny))
    return curvature * np.outer(scale, scale), scale


def _inverse(curvature: np.ndarray) -> np.ndarray:
    """Inverse of a curvature; directions that it hardly sees are left alone."""
    matrix, scale = _scaled(curvature)
    return np.linalg.pinv(matrix, rcond=FULL_RANK, hermitian=True) * np.outer(scale, scale)


def fit_one_vs_rest(
    rows: DataFrame, classes: Sequence[int], features: str = "features", label: str = "label", unique: bool = False
) -> dict[int, np.ndarray]:
    """Weights of p = 1 / (1 + exp(-w.x)) for each of ``classes`` against all other rows.

    No intercept, no penalty. ``features`` is an array of doubles without
    nulls, of one length in all rows; a feature that is 0 in every row gets
    weight 0. Rows are read once per step, so ``rows`` should be stored.

    Where a class can be separated, the likelihood has no highest point; such a
    fit ends within 1e-10 of its upper limit per row. With ``unique`` it
    raises :class:`NoUniqueFitError`, as it does for collinear features. The
    test is exact: with H the curvature and g the gradient at the end, a
    single best point exists if sqrt(g' H^-1 g) times the largest
    sqrt(x' H^-1 x) of any row is at most 1/2, and Newton's method reaches that
    if and only if there is one. A fit that does not end within 100 steps is an
    error as well.
    """
    data = rows.select(F.col(features).alias("x"), F.col(label).cast("int").alias("y"))
    sizes = _sums(data, lambda x, y: np.concatenate([[len(x)], (x**2).sum(0)]))
    if not len(sizes):
        raise NoUniqueFitError("no rows to fit")
    n, used = sizes[0], np.flatnonzero(sizes[1:] > 0)
    scale = np.sqrt(sizes[1:][used] / n)
    width, upper = len(used), np.triu_indices(len(used))
    chosen = np.array(classes)

    def step(active: list[int], weights: np.ndarray) -> np.ndarray:
        """Log-likelihood, gradient and curvature of the active classes, a column each.

        Residuals are computed without subtracting near-equal numbers, so they stay right however small they get.
        """

        def of_batch(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            x = x[:, used] / scale
            z = x @ weights[:, active]
            side = np.where(y[:, None] == chosen[active], 1, -1)
            cost = np.logaddexp(0, -side * z)
            missed = np.exp(-np.logaddexp(0, side * z))
            pairs = x[:, upper[0]] * x[:, upper[1]]
            return np.vstack([-cost.sum(0), x.T @ (side * missed), pairs.T @ (missed * np.exp(-cost))]).ravel()

        return _sums(data, of_batch).reshape(-1, len(active))

    def farthest(inverse: np.ndarray) -> float:
        """Largest x' H^-1 x of any row."""
        return float(_sums(data, lambda x, y: np.array([np.einsum("ni,ij,nj->n", x[:, used] / scale, inverse, x[:, used] / scale).max()]), F.max)[0])

    weights = np.zeros((width, len(classes)))
    last = {k: (-np.inf, weights[:, k].copy(), np.zeros(width)) for k in range(len(classes))}
    active = list(range(len(classes))) if width else []
    for _ in range(MOST_STEPS):
        if not active:
            break
        found = step(active, weights)
        for column, k in enumerate(list(active)):
            likelihood, slope = found[0, column], found[1 : width + 1, column]
            before, origin, move = last[k]
            if likelihood < before - 1e-12 * abs(before):
                last[k] = (before, origin, move / 2)
                weights[:, k] = origin + move / 2
                continue
            curvature = np.zeros((width, width))
            curvature[upper] = curvature[upper[::-1]] = found[width + 1 :, column]
            if unique and np.linalg.eigvalsh(_scaled(curvature)[0])[0] < FULL_RANK:
                raise NoUniqueFitError("features are collinear or separate the classes")
            inverse = _inverse(curvature)
            move = inverse @ slope
            gain = float(slope @ move) / 2 / n
            if gain <= DONE:
                if not unique or np.sqrt(2 * n * max(gain, 0) * farthest(inverse)) <= 0.5:
                    weights[:, k] += move
                    active.remove(k)
                    continue
                if gain <= EXHAUSTED:
                    raise NoUniqueFitError("features separate the classes")
            last[k] = (likelihood, weights[:, k].copy(), move)
            weights[:, k] += move
    if active:
        raise ArithmeticError(f"no fit within {MOST_STEPS} steps for classes {[classes[k] for k in active]}")
    out = np.zeros((len(sizes) - 1, len(classes)))
    out[used] = weights / scale[:, None]
    return {c: out[:, k] for k, c in enumerate(classes)}


def margins(features: Column, weights: dict[int, np.ndarray]) -> Column:
    """w.x for each class, in the order of ``weights``."""
    return F.array(*[sum((F.lit(float(v)) * features[i] for i, v in enumerate(w)), F.lit(0.0)) for w in weights.values()])
