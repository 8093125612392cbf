"""Spectrum slicing and whitening against NumPy's eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest

from labelscope.llm.spectrum import Spectrum, count_positive
from labelscope.llm.whitening import whiten, whole_vectors


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0.5], [3, 3, 3, 1, 1, 0], [1, 1 - 1e-9, 1 - 2e-9, 1e-3, 0, 0], [0] * 6, [2, 1e-8, 1e-9, 0, 0, 0], [7]])
def test_leading_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = Spectrum(matrix).leading(4)
    expected = [v for v in values if v > 0][:4]
    assert found == pytest.approx(expected, rel=1e-6, abs=1e-13)
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max(initial=0) < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * found).max(initial=0) < 1e-13 * max(1, max(values))


def test_signs_of_eigenvalues():
    draw = np.random.default_rng(5)
    for size in range(1, 12):
        matrix = draw.integers(-3, 4, (size, size)).astype(float)
        matrix = np.where(draw.random((size, size)) < 0.4, 0, matrix)
        matrix = matrix + matrix.T
        assert count_positive(matrix) == (np.linalg.eigvalsh(matrix) > 1e-9).sum()


def test_whitened_components(spark):
    draw = np.random.default_rng(6)
    values = draw.standard_normal((400, 20)) @ draw.standard_normal((20, 20))
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(values)] + [(1000 + i, [float(c) for c in values[0]]) for i in range(300)]
    odd = [(2000, None), (2001, [float("nan")] * 20), (2002, [None] * 20), (2003, [float("inf")] * 20), (None, [1.0]), (2004, [])]
    table = spark.createDataFrame([(*r, 5) for r in rows + odd], "vec_id long, embedding array<double>, n int").repartition(5)
    got = whiten(whole_vectors(table, "vec_id", "embedding"), "vec_id").toPandas()
    kept = rows + [(None, [1.0] + [0.0] * 19), (2004, [0.0] * 20)]
    x = np.floor(64 * np.array([v for _, v in kept])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    spread = np.cov(fit.T, bias=True)
    e, v = np.linalg.eigh(spread)
    assert len(got) == 16 * len(kept) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-8
    for component, part in got[got.vec_id.notna()].groupby("component"):
        part = part.set_index("vec_id").loc[[i for i, _ in kept if i is not None]]
        same = np.array([i is not None for i, _ in kept])
        expected = ((x - total / n) @ v[:, -component] / np.sqrt(e[-component]))[same]
        assert min(np.abs(part["whitened"] - s * expected).max() for s in (1, -1)) < 1e-8
        assert part["explained"].iat[0] == pytest.approx(e[-component] / e.sum())
        assert (part["deviation"].to_numpy() == ((n * x - total) ** 2).sum(1)[same]).all()


def test_tables_without_spread(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [0.5]), (2, [0.5])]):
        assert whiten(whole_vectors(spark.createDataFrame(rows, schema), "vec_id", "embedding"), "vec_id").count() == 0
    got = whiten(whole_vectors(spark.createDataFrame([(1, [0.5, 1.0]), (2, [1.5, 1.0])], schema), "vec_id", "embedding"), "vec_id").collect()
    assert [(r.component, abs(round(r.whitened, 9)), r.explained) for r in got] == [(1, 1.0, 1.0)] * 2
