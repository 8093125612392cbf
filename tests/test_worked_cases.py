"""Small hand-checked cases for the operators, built as tables in the test."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from labelscope.functions.cyclic import cyclic_cos, cyclic_sin
from labelscope.operators.metrics import row_cross_entropy
from labelscope.operators.models import (
    SingularCovarianceError,
    fit_svm_sgd,
    gaussian_classes,
    mahalanobis,
)
from labelscope.operators.ranks import midranks, one_vs_rest_u, rank_auc, sparse_rank_auc
from labelscope.operators.stats import column_stats, standardize
from labelscope.plans import model_scores as ms

VALUES = [1.0, 2.0, 2.0, 3.0, 3.0, 4.0]
LABELS = [0, 0, 1, 0, 1, 1]


@pytest.fixture
def ranked(spark):
    rows = [(v, bool(y)) for v, y in zip(VALUES, LABELS)]
    return spark.createDataFrame(rows, "value double, positive boolean")


def test_u_and_midranks(spark, ranked):
    u = rank_auc(ranked, "value", "positive").first()
    assert (u.n_pos, u.n_neg) == (3, 3)
    assert u.u == pytest.approx(7 / 9)
    neg = rank_auc(ranked.withColumn("value", -F.col("value")), "value", "positive").first()
    assert neg.u == pytest.approx(2 / 9)
    flat = rank_auc(ranked.withColumn("value", F.lit(1.0)), "value", "positive").first()
    assert flat.u == pytest.approx(0.5)
    one = rank_auc(ranked.filter("positive"), "value", "positive").first()
    assert one.u is None
    ranks = sorted(r.midrank for r in midranks(ranked, "value").collect())
    assert ranks == [1.0, 2.5, 2.5, 4.5, 4.5, 6.0]


def _write_scores(spark, rows):
    path = tempfile.mkdtemp(prefix="scores-")
    spark.createDataFrame(
        rows, "score_id bigint, example_id bigint, model string, fold int, score double, label double"
    ).write.parquet(os.path.join(path, "model_scores.parquet"))
    return path


def test_confusion_and_metrics_worked_case(spark):
    # Scores above 0.5 exactly where value > 1, so the prediction is value > 1.
    rows = [(i, i, "m", None, 1.0 if v > 1 else 0.0, float(y)) for i, (v, y) in enumerate(zip(VALUES, LABELS))]
    data = _write_scores(spark, rows)
    c = ms.model_confusion_counts(spark, data).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (3, 2, 0, 1)
    m = ms.model_classification_metrics(spark, data).first()
    assert m.precision == pytest.approx(0.6)
    assert m.weighted_f1 == pytest.approx(0.625)


def test_cross_entropy_guards(spark):
    df = spark.createDataFrame([(0.5, 1.0), (1.0, 1.0), (0.0, 0.0)], "p double, y double")
    total = df.agg(F.sum(row_cross_entropy(F.col("p"), F.col("y")))).first()[0]
    assert total == pytest.approx(math.log(2))
    worse = df.union(spark.createDataFrame([(0.0, 1.0)], "p double, y double"))
    assert worse.agg(F.sum(row_cross_entropy(F.col("p"), F.col("y")))).first()[0] == math.inf


def test_cyclic_encodings(spark):
    df = spark.createDataFrame([(0,), (6 * 3600,), (12 * 3600,), (18 * 3600,)], "s int")
    got = df.select(
        cyclic_sin(F.col("s") - 43200, 86400).alias("a"), cyclic_cos(F.col("s") - 43200, 86400).alias("b")
    ).collect()
    for r, (a, b) in zip(got, [(0, -1), (-1, 0), (0, 1), (1, 0)]):
        assert r.a == pytest.approx(a, abs=1e-12) and r.b == pytest.approx(b, abs=1e-12)
    days = spark.createDataFrame([(0,), (3,), (1,), (6,)], "d int").select(
        cyclic_sin(F.col("d"), 7).alias("a"), cyclic_cos(F.col("d"), 7).alias("b")
    ).collect()
    assert days[0].a == pytest.approx(0) and days[0].b == pytest.approx(1)
    assert days[1].a == pytest.approx(0.433884, abs=1e-6) and days[1].b == pytest.approx(-0.900969, abs=1e-6)
    # Monday and Saturday have the same cosine, bit for bit.
    assert days[2].b == days[3].b and days[2].a == -days[3].a


def test_column_stats_and_standardize(spark):
    df = spark.createDataFrame(
        [("d", [1.0, 0.0, 5.0]), ("d", [2.0, 3.0, 5.0]), ("d", [3.0, 0.0, 5.0])], "g string, features array<double>"
    )
    stats = {r.feature: r for r in column_stats(df, ["g"]).collect()}
    assert [stats[i].variance for i in range(3)] == pytest.approx([1.0, 3.0, 0.0])
    assert (stats[1].min, stats[1].max) == (0.0, 3.0)
    first = [r.features for r in standardize(df, ["g"]).collect() if r.features[0] < 0][0]
    assert first == pytest.approx([-1.0, -0.577350, 0.0], abs=1e-6)


def test_sparse_u_derives_zero_group(spark):
    # Made-up sparse rows: feature 1 is never stored and must score 0.5.
    nonzero = spark.createDataFrame(
        [("d", 0, 1.0, True), ("d", 0, 1.0, True), ("d", 0, 1.0, False)],
        "g string, feature int, value double, positive boolean",
    )
    totals = spark.createDataFrame([("d", 0, 3, 2), ("d", 1, 3, 2)], "g string, feature int, n_pos long, n_neg long")
    got = {r.feature: r.u for r in sparse_rank_auc(nonzero, totals, ["g"]).collect()}
    # Positives 1, 1, 0 against negatives 1, 0: wins 2, ties 3 -> (2 + 1.5) / 6.
    assert got[0] == pytest.approx(3.5 / 6)
    assert got[1] == pytest.approx(0.5)


def test_one_vs_rest_matches_binary_split(spark):
    rng = np.random.default_rng(5)
    rows = [(int(c), float(v)) for c, v in zip(rng.integers(0, 4, 200), rng.integers(0, 9, 200))]
    df = spark.createDataFrame(rows, "c int, value double")
    got = {r.c: r.u for r in one_vs_rest_u(df, "value", "c").collect()}
    for c in range(4):
        single = rank_auc(df.withColumn("positive", F.col("c") == c), "value", "positive").first().u
        assert got[c] == pytest.approx(single)


def test_quadratic_score_and_posteriors(spark):
    rows = [(0, [0.0]), (0, [2.0]), (1, [3.0]), (1, [5.0]), (1, [7.0]), (1, [9.0])]
    df = spark.createDataFrame(rows, "class int, features array<double>")
    total = gaussian_classes(df, "class", divisor="total")
    assert total[(0,)]["cov"][0, 0] == pytest.approx(1 / 3)
    assert total[(1,)]["cov"][0, 0] == pytest.approx(10 / 3)
    x = spark.createDataFrame([([3.0],)], "features array<double>")
    d0 = mahalanobis(F.col("features"), total[(0,)]["mean"], total[(0,)]["inv"])
    d1 = mahalanobis(F.col("features"), total[(1,)]["mean"], total[(1,)]["inv"])
    assert x.select(((d0 - d1) / 2).alias("s")).first().s == pytest.approx(4.65)
    own = gaussian_classes(df, "class", divisor="class")
    assert own[(0,)]["cov"][0, 0] == pytest.approx(1.0) and own[(1,)]["cov"][0, 0] == pytest.approx(5.0)
    d0 = mahalanobis(F.col("features"), own[(0,)]["mean"], own[(0,)]["inv"])
    d1 = mahalanobis(F.col("features"), own[(1,)]["mean"], own[(1,)]["inv"])
    log_odds = (d0 - d1) / 2 + (own[(0,)]["logdet"] - own[(1,)]["logdet"]) / 2
    equal = x.select((1 / (1 + F.exp(-log_odds))).alias("p")).first().p
    observed = x.select((1 / (1 + F.exp(-(log_odds + math.log(4 / 2))))).alias("p")).first().p
    assert equal == pytest.approx(0.573289, abs=1e-6)
    assert observed == pytest.approx(0.728777, abs=1e-6)


def test_singular_covariance_is_an_error(spark):
    rows = [(c, [float(v), float(v)]) for c, v in [(0, 1), (0, 2), (0, 4), (1, 3), (1, 5), (1, 8)]]
    df = spark.createDataFrame(rows, "class int, features array<double>")
    with pytest.raises(SingularCovarianceError):
        gaussian_classes(df, "class", divisor="total")


def test_svm_three_steps(spark):
    rows = [([1.0, 2.0], 1.0), ([2.0, 0.5], 1.0), ([-1.0, -1.0], 0.0), ([-0.5, 1.0], 0.0)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    w, steps = fit_svm_sgd(df, 2, iterations=3)[()]
    assert steps == 3
    assert w == pytest.approx([1.270643, 0.296904], abs=1e-6)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_over_ranges_of_one_and_of_many_groups(spark, descending):
    from labelscope.operators.prefix import running_totals

    rng = np.random.default_rng(9)
    rows = [(int(g), float(v), int(w)) for g, v, w in zip(rng.integers(0, 3, 500), rng.normal(0, 1, 500), rng.integers(1, 5, 500))]
    df = spark.createDataFrame(rows, "g int, v double, w int").dropDuplicates(["g", "v"])
    plain = running_totals(df, "v", {"b": "w"}, by=["g"], descending=descending)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranged = running_totals(df, "v", {"b": "w"}, by=["g"], descending=descending)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    local = df.toPandas()
    for frame in (plain, ranged):
        got = {(r.g, r.v): r.b for r in frame.collect()}
        for g, part in local.groupby("g"):
            for _, row in part.iterrows():
                before = part[(part.v > row.v) if descending else (part.v < row.v)].w.sum()
                assert got[(g, row.v)] == before


@pytest.mark.parametrize("by", [[], ["g"]])
def test_midranks_of_values_that_fill_several_ranges(spark, by):
    """A third of all rows share one value in each group; missing groups form one of their own."""
    draw = np.random.default_rng(9)
    values = np.where(draw.random(4000) < 0.4, 5.0, draw.integers(0, 12, 4000))
    groups = draw.choice(["a", "b", None], 4000)
    rows = [(i, g, float(v)) for i, (g, v) in enumerate(zip(groups, values))] + [(-1, "a", None), (-2, "a", float("nan"))]
    table = spark.createDataFrame(rows, "id long, g string, v double").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = midranks(table, "v", by)
        assert ranked.columns == ["id", "g", "v", "midrank"]
        got = {r.id: r.midrank for r in ranked.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    local = pd.DataFrame(rows[:-2], columns=["id", "g", "v"]).fillna({"g": "none"})
    expected = (local.groupby("g")["v"] if by else local["v"]).rank(method="average")
    assert got == {-1: None, -2: None} | dict(zip(local["id"], expected))
