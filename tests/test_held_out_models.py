"""Forecasts, model comparison and category models, checked from their own written scores and by NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelscope.operators.logistic import NoUniqueFitError
from labelscope.plans import incidents, post_models, posts


def test_later_statuses_change_no_forecast(spark, sf001):
    """Posts after the cutoff are relabelled; posts closed after it were open when the model was trained."""
    rows = posts.leakfree_rows(spark, sf001).checkpoint()
    got = {(r.post_id, r.p) for r in post_models.closing_forecast(rows).collect()}
    at = F.to_timestamp(F.lit("2014-01-01 00:00:00+00:00"))
    changed = rows.withColumn("label", F.when(F.col("created_ts") >= at, 1 - F.col("label")).otherwise(F.col("label")))
    assert {(i, round(p, 9)) for i, p in got} == {(r.post_id, round(r.p, 9)) for r in post_models.closing_forecast(changed).collect()}
    assert len(got) <= rows.filter(F.col("created_ts") >= at).count()

    train = rows.filter(F.col("created_ts") < at).withColumn("late", F.coalesce(F.col("closed_ts") >= at, F.lit(False))).toPandas()
    x = train[posts.LEAKFREE_FEATURES].to_numpy(float)
    y = np.where(train["late"], 0, train["label"])
    scale = np.sqrt((x**2).mean(0))
    w = np.zeros(5)
    for _ in range(60):
        p = 1 / (1 + np.exp(-(x / scale) @ w))
        w += np.linalg.solve((x / scale).T * (p * (1 - p)) @ (x / scale), (x / scale).T @ (y - p))
    later = rows.filter(F.col("created_ts") >= at).toPandas()
    expected = 1 / (1 + np.exp(-later[posts.LEAKFREE_FEATURES].to_numpy(float) / scale @ w))
    found = dict(got)
    assert max(abs(found[i] - p) for i, p in zip(later["post_id"], expected) if (later["post_id"] == i).sum() == 1) < 1e-6


def test_leakfree_report_needs_a_single_best_fit(spark):
    """The posts are made up: the answer count alone tells closed from open ones."""
    rows = [(float(i % 7), i % 5 + 1, 5 if i % 2 else -5, i % 3, 10 + i % 11, i % 2) for i in range(200)]
    names = "owner_age_days double, reputation int, answer_count int, prior_closed_count int, body_length int, label int"
    vectors = posts.vectors(spark.createDataFrame(rows, names), posts.LEAKFREE_FEATURES)
    with pytest.raises(NoUniqueFitError):
        posts._logistic_summary(vectors, unique=True)


def test_models_are_measured_on_the_same_posts(spark, sf001, tmp_path):
    report = {r.model: r for r in post_models.posts_models_compare(spark, sf001, str(tmp_path)).collect()}
    assert set(report) == {"logistic", "svm", "mlp", "quadratic"}
    assert len({(r.n_test, r.tp + r.fn) for r in report.values()}) == 1
    scores = spark.read.parquet(f"{tmp_path}/scores").toPandas()
    for model, part in scores.groupby("model"):
        hits = (part["predicted"] & (part["label"] == 1)).sum()
        assert (report[model].n_test, report[model].tp) == (len(part), hits)
        assert (part["predicted"] == (part["score"] > (0.5 if model in ("logistic", "mlp") else 0))).all()
    assert min(report[m].auc for m in ("logistic", "mlp", "quadratic")) > 0.6


def test_category_counts_follow_from_the_weights(spark, sf001):
    report = incidents.incident_logistic_one_vs_rest(spark, sf001).toPandas().sort_values("category_id")
    rows = incidents.incident_vectors(spark, sf001).toPandas()
    x, y = np.array(rows["features"].tolist()), rows["label"].to_numpy(int)
    weights = report[[f"w{i}" for i in range(1, 8)]].to_numpy()
    predicted = report["category_id"].to_numpy()[(x @ weights.T).argmax(1)]
    assert report["n_pos"].sum() == (report["tp"] + report["fp"]).sum() == len(rows)
    for r in report.itertuples():
        mine, named = y == r.category_id, predicted == r.category_id
        assert (r.n_pos, r.tp, r.fp, r.fn, r.tn) == (mine.sum(), (mine & named).sum(), (~mine & named).sum(), (mine & ~named).sum(), (~mine & ~named).sum())
        w = np.array([getattr(r, f"w{i}") for i in range(1, 8)])
        scale = np.sqrt((x**2).mean(0))
        p = np.exp(-np.logaddexp(0, -x @ w))
        slope = (x / scale).T @ (mine - p)
        step = np.linalg.lstsq((x / scale).T * (p * (1 - p)) @ (x / scale), slope, rcond=1e-12)[0]
        assert slope @ step / 2 / len(x) < 1e-7
