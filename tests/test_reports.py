"""New reports against pandas and against the jobs they extend; CSV records that are too short."""

from __future__ import annotations

import pytest

from labelscope.plans import posts
from labelscope.plans.incidents import read_incidents_csv


def test_feature_correlation_equals_pandas(spark, sf001):
    rows = posts.features_of(spark, sf001).select("label", *posts.NUMERIC_FEATURES).toPandas().astype(float)
    got = posts.posts_feature_correlation(spark, sf001).collect()
    assert len(got) == 10 * rows["label"].nunique()
    for r in got:
        group = rows[rows["label"] == r.label]
        assert r.n == len(group)
        assert r.r == pytest.approx(group[r.feature_a].corr(group[r.feature_b]), abs=1e-9)


def test_leakfree_report_explains_the_gain(spark, sf001):
    r = posts.posts_leakfree_logistic_report(spark, sf001).first()
    whole = posts.posts_logistic_report(spark, sf001).first()
    assert r.auc_whole_history == pytest.approx(whole.auc)
    assert r.leak_gain == pytest.approx(whole.auc - r.auc)
    assert r.tp + r.fp + r.fn + r.tn == whole.tp + whole.fp + whole.fn + whole.tn


def test_short_incident_record_fails_any_read(spark, tmp_path):
    file = tmp_path / "incidents.csv"
    file.write_text("a,b,c,d,e,f,g\n1,X,2020-01-01 00:00:00,Monday,N,1.0,2.0\n2,X,2020-01-01 00:00:00\n")
    with pytest.raises(Exception):
        read_incidents_csv(spark, str(file)).select("incident_id").collect()
