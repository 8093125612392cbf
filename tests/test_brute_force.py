"""Jobs without reference SQL, checked against NumPy on the collected rows."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from labelscope.plans import posts as px
from labelscope.plans import vectors as vx


def by_dataset(spark, data_dir):
    rows = vx.labelled_vectors(spark, data_dir).collect()
    out = {}
    for r in rows:
        out.setdefault(r.dataset, []).append(r)
    return out


def classes_of(rows):
    x = np.array([r.features for r in rows])
    c = np.array([1 if int(r.label) == 1 else 0 for r in rows])
    return x, c


def u_statistic(scores, positive):
    pos, neg = scores[positive], scores[~positive]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("divisor", ["total", "class"])
def test_class_covariances(spark, sf001, divisor):
    job = vx.vector_class_covariance if divisor == "total" else vx.vector_class_covariance_by_class
    got = {(r.dataset, r["class"], r.i, r.j): r.cov for r in job(spark, sf001).collect()}
    for dataset, rows in by_dataset(spark, sf001).items():
        x, c = classes_of(rows)
        for k in (0, 1):
            xc = x[c == k]
            dev = xc - xc.mean(axis=0)
            scatter = dev.T @ dev
            denom = len(x) if divisor == "total" else len(xc)
            d = x.shape[1]
            for i in range(d):
                for j in range(i, d):
                    assert got[(dataset, k, i, j)] == pytest.approx(scatter[i, j] / denom, rel=1e-7, abs=1e-9)


def test_standardize_and_center(spark, sf001):
    data = by_dataset(spark, sf001)
    std = vx.vector_standardize(spark, sf001).collect()
    centred = vx.vector_center_by_class(spark, sf001).collect()
    for dataset, rows in data.items():
        x, c = classes_of(rows)
        mean, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
        expected = sorted(
            tuple(np.round(np.where(sd > 0, (row - mean) / np.where(sd > 0, sd, 1), 0.0), 6)) for row in x
        )
        got = sorted(tuple(np.round(r.features, 6)) for r in std if r.dataset == dataset)
        assert got == expected
        means = {k: x[c == k].mean(axis=0) for k in (0, 1) if (c == k).any()}
        expected_c = sorted(tuple(np.round(row - means[k], 6)) for row, k in zip(x, c))
        got_c = sorted(tuple(np.round(r.features, 6)) for r in centred if r.dataset == dataset)
        assert got_c == expected_c


def _gauss_model(x, c, divisor):
    out = {}
    for k in (0, 1):
        xc = x[c == k]
        dev = xc - xc.mean(axis=0)
        cov = dev.T @ dev / (len(x) if divisor == "total" else len(xc))
        out[k] = (xc.mean(axis=0), np.linalg.inv(cov), np.linalg.slogdet(cov)[1], len(xc))
    return out


def _mahal(x, m):
    d = x - m[0]
    return np.einsum("ni,ij,nj->n", d, m[1], d)


def test_quadratic_and_posterior(spark, sf001):
    rows = by_dataset(spark, sf001)["gauss2"]
    x, c = classes_of(rows)
    total = _gauss_model(x, c, "total")
    score = (_mahal(x, total[0]) - _mahal(x, total[1])) / 2
    got = sorted(r.score for r in vx.vector_quadratic_score(spark, sf001).collect())
    assert got == pytest.approx(sorted(score), rel=1e-7, abs=1e-9)
    own = _gauss_model(x, c, "class")
    log_odds = (_mahal(x, own[0]) - _mahal(x, own[1])) / 2 + (own[0][2] - own[1][2]) / 2
    posterior = vx.vector_gaussian_posterior(spark, sf001).collect()
    assert sorted(r.log_odds for r in posterior) == pytest.approx(sorted(log_odds), rel=1e-7, abs=1e-9)
    prior = math.log(own[1][3] / own[0][3])
    observed = sorted(1 / (1 + np.exp(-(log_odds + prior))))
    assert sorted(r.posterior_observed for r in posterior) == pytest.approx(observed, rel=1e-7, abs=1e-12)
    compared = vx.gaussian_models_compare(spark, sf001).collect()
    assert all(abs(r.p1_gauss + r.p0_gauss - 1) < 1e-12 for r in compared)
    assert sorted(r.p1_gauss for r in compared) == pytest.approx(
        sorted(1 / (1 + np.exp(-log_odds))), rel=1e-7, abs=1e-12
    )


def test_pooled_cross_validated_u(spark, sf001):
    scores = vx.vector_out_of_fold_scores(spark, sf001).collect()
    got = {r.dataset: r for r in vx.vector_crossvalidated_auc(spark, sf001).collect()}
    for dataset in ("gauss2", "counts5"):
        p = np.array([r.p for r in scores if r.dataset == dataset])
        y = np.array([r.label == 1.0 for r in scores if r.dataset == dataset])
        assert got[dataset].n == len(p)
        assert got[dataset].cv_u == pytest.approx(u_statistic(p, y))


def test_dense_text_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="dense-")
    vx.dense_text_export(spark, sf001, out_dir=out)
    lines = [r.value for r in spark.read.text(f"{out}/lines").collect()]
    rows = by_dataset(spark, sf001)["sparse300"]
    assert len(lines) == len(rows)
    parsed = []
    for line in lines:
        label, rest = line.split("   ")
        values = rest.split(" ")
        assert len(values) == 300 and all("." in v for v in values + [label])
        parsed.append((float(label), tuple(float(v) for v in values)))
    assert sorted(parsed) == sorted((r.label, tuple(r.features)) for r in rows)


def test_topic_vectors_laws(spark, sf001):
    vecs = px.posts_topic_vectors(spark, sf001).collect()
    feats = sorted(tuple(r) for r in px.posts_libsvm_export(spark, sf001).collect())
    assert sorted((r.label, tuple(r.features[:5])) for r in vecs) == [(lab, tuple(f)) for lab, f in feats]
    counts = {r.tag: r.n_posts for r in px.post_tag_counts(spark, sf001).collect()}
    kept = px.kept_posts(px.posts(spark, sf001)).collect()
    expected = sorted(
        round(sum(counts[t] for t in {getattr(k, f"tag{i}") for i in range(1, 6)} if t), 6) for k in kept
    )
    assert sorted(round(sum(r.features[5:]), 6) for r in vecs) == pytest.approx(expected, rel=1e-6)


def test_post_reports(spark, sf001):
    rows = px.vectors(px.features_of(spark, sf001)).collect()
    x = np.array([r.features for r in rows])
    label = np.array([r.label for r in rows])
    svm = px.posts_svm_report(spark, sf001).first()
    y = 2 * label - 1
    w = np.zeros(5)
    for t in range(1, 101):
        eta = 1 / math.sqrt(t)
        g = -(x * (y * (y * (x @ w) < 1))[:, None]).sum(axis=0) / len(y)
        new = (1 - 0.01 * eta) * w - eta * g
        done = np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    assert [svm[f"w{i}"] for i in range(1, 6)] == pytest.approx(list(w), rel=1e-8)
    m = x @ w
    assert svm.margin_mean == pytest.approx(m.mean(), rel=1e-8)
    assert svm.tp == int(((m > 0) & (label == 1)).sum())
    quad = px.posts_quadratic_report(spark, sf001).first()
    c = (label == 1).astype(int)
    model = _gauss_model(x, c, "total")
    score = (_mahal(x, model[0]) - _mahal(x, model[1])) / 2
    assert (quad.n_pos, quad.n_neg) == (int(c.sum()), int((1 - c).sum()))
    assert 0.5 < quad.auc <= 1.0
    assert abs(quad.auc - u_statistic(score, c == 1)) < 0.02
    mlp = px.posts_mlp_report(spark, sf001).first()
    assert mlp.n_train + mlp.n_test == len(rows)
    share = max(label.mean(), 1 - label.mean())
    assert mlp.weighted_f1 >= 2 * share * 1.0 / (share + 1.0) * share - 1e-9


def test_covariance_of_wide_vectors_in_groups_of_different_width(spark):
    from labelscope.operators.stats import class_scatter

    rng = np.random.default_rng(5)
    groups = {("a", 1): rng.normal(3, 1, (90, 300)), ("b", 0): rng.normal(0, 5, (40, 2)), ("b", 1): np.ones((1, 2))}
    rows = [(*key, [float(v) for v in row]) for key, x in groups.items() for row in x]
    df = spark.createDataFrame(rows, "g string, c int, features array<double>").repartition(5)
    got = class_scatter(df, ["g", "c"]).toPandas()
    for (g, c), x in groups.items():
        part = got[(got.g == g) & (got.c == c)]
        want = (x - x.mean(0)).T @ (x - x.mean(0))
        assert len(part) == x.shape[1] * (x.shape[1] + 1) // 2 and set(part["n"]) == {len(x)}
        assert np.abs(part["scatter"] - want[part["i"], part["j"]]).max() < 1e-8


def test_covariance_keeps_its_digits_with_large_means_and_zeros(spark):
    from labelscope.operators.stats import class_scatter

    rng = np.random.default_rng(4)
    x = np.column_stack([1e8 + rng.normal(0, 1, 400), 1e8 + rng.normal(0, 2, 400), rng.poisson(0.4, 400), np.zeros(400)])
    df = spark.createDataFrame([(1, [float(v) for v in row]) for row in x], "g int, features array<double>")
    want = np.cov(x.T, bias=True) * len(x)
    got = {(r.i, r.j): r.scatter for r in class_scatter(df, ["g"]).collect()}
    assert len(got) == 10
    for (i, j), value in got.items():
        assert value == pytest.approx(want[i, j], rel=1e-4, abs=1e-4)
