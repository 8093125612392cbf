"""Calibration ranges, per-fold areas and the balanced sample, on values worked out by hand or by counting."""

from collections import Counter

import pytest

from labelscope.plans import model_scores as ms
from labelscope.plans import posts as px
from labelscope.plans import vectors as vx


def test_calibration_of_four_scores(spark, tmp_path):
    rows = [(i, i, "m", 0, s, y) for i, (s, y) in enumerate([(0.2, 0.0), (0.25, 1.0), (1.0, 1.0), (1.0, 1.0)])]
    rows += [(9, 9, "m", None, 0.5, 1.0), (10, 10, "svm", 0, 0.5, 1.0), (11, 11, "m", 0, 1.5, 1.0), (12, 12, "m", 0, float("nan"), 1.0)]
    schema = "score_id long, example_id long, model string, fold int, score double, label double"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/model_scores.parquet")
    low, high = ms.model_calibration_report(spark, str(tmp_path)).orderBy("bin").collect()
    assert (low.bin, low.n, high.bin, high.n) == (2, 2, 9, 2)
    assert (low.mean_score, low.positive_share, low.gap, high.gap) == pytest.approx((0.225, 0.5, -0.275, 0))
    assert low.calibration_error == high.calibration_error == pytest.approx(0.1375)


def test_balanced_sample(spark):
    rows = [(i // 2 if i < 400 else i, "t" if i % 3 else None, int(i >= 900)) for i in range(1000)]
    df = spark.createDataFrame(rows, "post_id long, tag string, label int")
    got = [tuple(r) for r in px.balanced_sample(df).collect()]
    assert Counter(r[2] for r in got) == {0: 100, 1: 100}
    assert not Counter(got) - Counter(rows)
    assert Counter(got) == Counter(tuple(r) for r in px.balanced_sample(df.repartition(7, "tag")).collect())
    assert Counter(got) != Counter(tuple(r) for r in px.balanced_sample(df, seed=2).collect())
    few = df.filter("label = 1 or post_id < 10")
    assert px.balanced_sample(few).filter("label = 0").count() == 20


def test_copies_of_a_row_are_drawn_one_by_one(spark):
    """Of 1,000 equal open rows about 300 are drawn, as the overall share says, whatever the seed."""
    rows = [(7 if i < 1000 else i, int(i >= 3000)) for i in range(3900)]
    df = spark.createDataFrame(rows, "post_id long, label int")
    for seed in range(1, 5):
        assert abs(px.balanced_sample(df, seed).filter("post_id = 7").count() - 300) < 127


def test_balanced_posts(spark, sf001):
    counts = Counter(r.label for r in px.posts_balanced_sample(spark, sf001).collect())
    assert counts[0] == counts[1] > 0


def test_fold_areas_surround_the_pooled_one(spark, sf001):
    scores = vx.vector_out_of_fold_scores(spark, sf001).toPandas()
    found = vx.vector_roc_by_fold(spark, sf001).collect()
    assert len(found) == len(scores.groupby(["dataset", "fold"]))
    for r in found:
        part = scores[(scores.dataset == r.dataset) & (scores.fold == r.fold)]
        pos, neg = part.p[part.label == 1].to_numpy(), part.p[part.label != 1].to_numpy()
        assert (r.n, r.n_pos) == (len(part), len(pos))
        if len(pos) and len(neg):
            wins = (pos[:, None] > neg).sum() + (pos[:, None] == neg).sum() / 2
            assert r.auc == pytest.approx(wins / len(pos) / len(neg))
        else:
            assert r.auc is None
