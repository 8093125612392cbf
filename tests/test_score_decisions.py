"""Calibrated probabilities, decision costs and area differences against brute force."""

import math
import random

import numpy as np
import pytest

from labelscope.operators.isotonic import out_of_fold_probability, pool
from labelscope.plans.score_decisions import auc_differences, decision_costs, model_auc_differences, model_scores_calibrate

SCHEMA = "score_id long, model string, fold int, example_id long, score double, positive boolean"


def made_up_scores(seed, models=("forest", "svm"), n=160):
    """Scores made up for the test, with many ties; infinite ones are included."""
    rng = random.Random(seed)
    rows = []
    for model in models:
        for example in range(n):
            score = rng.choice([round(rng.gauss(0, 2), 1), float(rng.randrange(-3, 4))])
            score = math.inf if rng.random() < 0.02 else score
            rows.append((len(rows), model, rng.randrange(4), example, score, (example * 7919 % 100) / 25 - 2 + rng.gauss(0, 1) < score))
    return rows


def isotonic_at(training, score):
    """Largest over starts of the smallest mean over ends: the fit by its min-max formula."""
    values = sorted({s for s, _ in training})
    if not values:
        return None
    at = max([v for v in values if v <= score], default=values[0])
    def mean(low, high):
        inside = [y for s, y in training if low <= s <= high]
        return sum(inside) / len(inside)
    return max(min(mean(low, high) for high in values if high >= at) for low in values if low <= at)


def test_probabilities_follow_the_minmax_formula(spark):
    rows = made_up_scores(1) + [(1000, "alone", 0, 1, 0.5, True)]
    found = {r.score_id: r.probability for r in out_of_fold_probability(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i, model, fold, _, score, _ in rows:
        expected = isotonic_at([(r[4], r[5]) for r in rows if r[1] == model and r[2] != fold], score)
        assert found[i] == (None if expected is None else pytest.approx(expected, abs=1e-12))


def test_worked_case(spark):
    training = [(i, "m", 0, i, float(i), i % 2 == 0) for i in (1, 2, 3, 4)]
    found = out_of_fold_probability(spark.createDataFrame([*training, (9, "m", 1, 9, 3.7, True)], SCHEMA))
    assert [r.probability for r in found.filter("score_id = 9").collect()] == [0.5]


def test_pooling_in_parts_is_pooling_at_once():
    rng = np.random.default_rng(5)
    hits = np.concatenate([np.ones(40, np.int64), rng.integers(0, 2, 400), np.zeros(1, np.int64)])
    whole = (np.arange(len(hits), dtype=float), np.ones(len(hits), np.int64), hits)
    parts = [pool(*(c[a : a + 37] for c in whole)) for a in range(0, len(hits), 37)]
    for one, other in zip(pool(*whole), pool(*(np.concatenate(c) for c in zip(*parts)))):
        assert (one == other).all()


def test_costs_of_decisions(spark):
    rows = [("m", 0.3, True), ("m", 0.3, False), ("m", 0.9, True), ("m", 0.1, False), ("m", None, True)]
    found = {r.tenths: r for r in decision_costs(spark.createDataFrame(rows, "model string, probability double, positive boolean")).collect()}
    assert sorted(found) == list(range(1, 10))
    assert found[2][2:6] == (2, 1, 0, 1) and found[3][2:6] == (1, 0, 1, 2)  # 0.3 is no reason to act at a cost of 0.3
    assert found[3].mean_cost == pytest.approx(0.7 / 4) and found[3].fixed_cost == pytest.approx(0.3 * 2 / 4)
    assert found[3].saving == pytest.approx(0.15 - 0.175)


def test_area_differences_against_all_pairs(spark):
    rows = [(i, m, f, e, s, e % 3 == 0) for i, m, f, e, s, _ in made_up_scores(2, ("a", "b", "c"), 60)]
    rows += [(900, "a", 0, 5, 9.0, False), (901, "b", 0, 7, 1.0, True), (902, "lone", 0, 3, 1.0, True)]
    last = {(r[1], r[3]): r for r in sorted(rows)}
    found = {(r.model_a, r.model_b): r for r in auc_differences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c"), ("a", "lone"), ("b", "lone"), ("c", "lone")}
    assert found["a", "lone"].auc_a is None and found["a", "lone"].se is None and found["a", "lone"].n_pos == 1
    for a, b in [("a", "b"), ("a", "c"), ("b", "c")]:
        shared = [e for e in range(60) if last[a, e][5] == last[b, e][5]]
        pos, neg = [e for e in shared if last[a, e][5]], [e for e in shared if not last[a, e][5]]
        wins = {m: np.array([[(last[m, p][4] > last[m, n][4]) + (last[m, p][4] == last[m, n][4]) / 2 for n in neg] for p in pos]) for m in (a, b)}
        d = wins[a] - wins[b]
        se = math.sqrt(d.mean(1).var(ddof=1) / len(pos) + d.mean(0).var(ddof=1) / len(neg))
        expected = (len(pos), len(neg), wins[a].mean(), wins[b].mean(), d.mean(), se, d.mean() / se)
        assert tuple(found[a, b])[2:] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_scores(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = model_scores_calibrate(spark, data).toPandas()
    assert rows["score_id"].is_unique and rows["probability"].dropna().between(0, 1).all()
    pairs = model_auc_differences(spark, data).toPandas()
    assert (pairs["model_a"] < pairs["model_b"]).all() and pairs["auc_a"].dropna().between(0, 1).all()
