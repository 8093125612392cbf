"""Model jobs against brute-force NumPy fits, and file and stream round trips."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelscope.operators.models import fit_logistic_sparse
from labelscope.plans import posts as px
from labelscope.plans import vectors as vx
from labelscope.sources.posts_csv import convert_raw_posts, read_converted_posts, write_converted_csv
from labelscope.streaming.jobs import owner_counts_stream


def newton_logistic(x: np.ndarray, y: np.ndarray, iters: int = 50) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (y - p)
        h = (x * (p * (1 - p))[:, None]).T @ x
        w = w + np.linalg.solve(h, g)
    return w


def dense(spark, data_dir, dataset):
    rows = vx.labelled_vectors(spark, data_dir).filter(F.col("dataset") == dataset).collect()
    return np.array([r.features for r in rows]), np.array([r.label for r in rows])


def test_logistic_fit_has_zero_gradient(spark, sf001):
    weights = {}
    for r in vx.vector_logistic_fit(spark, sf001).collect():
        weights.setdefault(r.dataset, {})[r.feature] = r.weight
    x, y = dense(spark, sf001, "counts5")
    w = np.array([weights["counts5"][i] for i in range(5)])
    grad = x.T @ (y - 1 / (1 + np.exp(-x @ w)))
    assert np.max(np.abs(grad)) < 1e-6 * max(1.0, np.abs(x).sum())
    assert w == pytest.approx(newton_logistic(x, y), rel=1e-6, abs=1e-9)


def test_posts_logistic_report_matches_newton(spark, sf001):
    report = px.posts_logistic_report(spark, sf001).first()
    rows = px.vectors(px.features_of(spark, sf001)).collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    expected = newton_logistic(x, y)
    got = np.array([report[f"w{i}"] for i in range(1, 6)])
    assert got == pytest.approx(expected, rel=1e-3)
    p = 1 / (1 + np.exp(-x @ got))
    assert report.tp == int(((p > 0.5) & (y == 1)).sum())
    assert report.tp + report.fp + report.fn + report.tn == len(y)


def test_svm_fit_replays_the_iterations(spark, sf001):
    got = {}
    for r in vx.vector_svm_fit(spark, sf001).collect():
        got.setdefault(r.dataset, {})[r.feature] = (r.weight, r.iterations)
    x, label = dense(spark, sf001, "gauss2")
    y = 2 * label - 1
    w = np.zeros(2)
    steps = 0
    for t in range(1, 101):
        eta = 1 / math.sqrt(t)
        active = y * (x @ w) < 1
        g = -(x * (y * active)[:, None]).sum(axis=0) / len(y)
        new = (1 - 0.01 * eta) * w - eta * g
        steps = t
        done = np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    assert [got["gauss2"][i][0] for i in range(2)] == pytest.approx(list(w), rel=1e-9)
    assert got["gauss2"][0][1] == steps


def _vector_table(spark, lines):
    path = tempfile.mkdtemp(prefix="vectors-")
    spark.createDataFrame(lines, "line_id bigint, dataset string, line string").write.parquet(
        os.path.join(path, "vector_lines.parquet")
    )
    return path


def test_mlp_learns_two_gaussians(spark):
    # Made-up Gaussian blobs around (-1, -1) and (1, 1).
    rng = np.random.default_rng(11)
    lines = []
    for i in range(1400):
        y = i % 2
        a, b = rng.normal(1 if y else -1, 0.7, 2)
        lines.append((i, "gauss2", f"{y} 1:{a:.6f} 2:{b:.6f}"))
    data = _vector_table(spark, lines)
    preds = vx.vector_mlp_fit(spark, data).collect()
    assert len(preds) >= 500
    accuracy = sum(int(r.prediction) == int(r.label) for r in preds) / len(preds)
    assert accuracy >= 0.8


def test_libsvm_parse_rules(spark):
    # Made-up lines, valid and malformed.
    lines = [
        (1, "gauss2", "1 1:0.5 2:-1.25"),
        (2, "gauss2", "  0.0  2:3  "),
        (3, "gauss2", "1 2:1 1:1"),
        (4, "gauss2", "1:0.5 2:1"),
        (5, "gauss2", "1 1: 0.5"),
        (6, "gauss2", "1 3:1"),
        (7, "other", "1 1:1"),
        (8, "counts5", "1"),
    ]
    got = {r.line_id: (r.label, r.features) for r in vx.labelled_vectors(spark, _vector_table(spark, lines)).collect()}
    assert got == {
        1: (1.0, [0.5, -1.25]),
        2: (0.0, [0.0, 3.0]),
        8: (1.0, [0.0] * 5),
    }


def test_split_and_folds_laws(spark, sf001):
    split = vx.vector_train_test_split(spark, sf001).collect()
    by_id = {}
    for r in split:
        assert by_id.setdefault((r.dataset, r.line_id), r.side) == r.side
    for dataset in vx.WIDTHS:
        sides = [r.side for r in split if r.dataset == dataset]
        n = len(sides)
        assert abs(sides.count("train") - n / 2) <= 4 * math.sqrt(n) + 1
    oof = vx.vector_out_of_fold_scores(spark, sf001).collect()
    n_rows = vx.labelled_vectors(spark, sf001).filter(F.col("dataset").isin("gauss2", "counts5")).count()
    assert len(oof) == n_rows
    assert all(0.0 <= r.p <= 1.0 for r in oof)


def _check_heavy_hitters(exact, got):
    total = sum(exact.values())
    for token, n in exact.items():
        if n >= 0.001 * total:
            assert token in got
        if n < 0.0005 * total:
            assert token not in got
    for token, est in got.items():
        assert abs(est - exact[token]) <= 0.0005 * total


def test_topic_weights_sum_to_tag_rows(spark, sf001):
    weights = px.tag_topics_fit(spark, sf001)
    sums = {r.tag: r.s for r in weights.groupBy("tag").agg(F.sum("weight").alias("s")).collect()}
    counts = {r.tag: r.n_posts for r in px.post_tag_counts(spark, sf001).collect()}
    assert set(sums) == set(counts)
    for tag, n in counts.items():
        assert sums[tag] == pytest.approx(n, rel=1e-6)
    topic_sums = [r.s for r in weights.groupBy("topic").agg(F.sum("weight").alias("s")).collect()]
    assert len(topic_sums) == 6 and all(s > 0 for s in topic_sums)


def test_libsvm_export_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="libsvm-")
    rows = sorted((r.label, tuple(r.features)) for r in px.posts_libsvm_export(spark, sf001, out_dir=out).collect())
    back = spark.read.format("libsvm").option("numFeatures", 5).load(f"{out}/libsvm")
    again = sorted((r.label, tuple(float(v) for v in r.features.toArray())) for r in back.collect())
    assert again == rows


def test_upsert_keeps_last_row_and_is_idempotent(spark, sf001):
    table = tempfile.mkdtemp(prefix="upsert-") + "/t"
    first = {r.post_id: r for r in px.posts_latest_upsert(spark, sf001, table).collect()}
    again = {r.post_id: r for r in px.posts_latest_upsert(spark, sf001, table).collect()}
    assert first == again
    raw = px.posts(spark, sf001).toPandas()
    last = raw.groupby("post_id").tail(1).set_index("post_id")
    assert len(first) == len(last)
    for post_id, row in last.iterrows():
        assert first[post_id].answer_count == (None if np.isnan(row.answer_count) else row.answer_count)
        assert first[post_id].status == row.status


def test_incremental_batches_equal_full_build(spark, sf001):
    table = tempfile.mkdtemp(prefix="incremental-") + "/t"
    raw = px.posts(spark, sf001)
    part = F.pmod(F.xxhash64("post_id", "body"), F.lit(3))
    for b in (2, 0, 1, 0):
        result = px.apply_post_batch(spark, table, raw.filter(part == b), f"b{b}")
    got = sorted(tuple(r) for r in result.select(*px.FEATURE_COLUMNS).collect())
    full = sorted(tuple(r) for r in px.features_of(spark, sf001).collect())
    assert got == full


RAW_CSV = (
    "post_id,created_at,owner_id,owner_created_at,reputation,answer_count,title,body,"
    "tag1,tag2,tag3,tag4,tag5,closed_at,status\n"
    '1,01/02/2020 12:00:00,7,2020-01-01,10,,"a, b","x ""y""\nz",sql,Spark,,,,,open\n'
    "2,01/03/2020 00:00:00,7,2020-01-01,,2,t,plain,sql,,,,,01/04/2020 00:00:00,off topic\n"
    '3,01/05/2020 06:00:00,8,01/05/2020 12:00:00,1,0,t,"p,q",,,,,,,open\n'
    "4,01/06/2020 00:00:00,9\n"
)


def test_raw_posts_conversion_worked_case(spark):
    # Made-up export with a quoted multi-line body and one truncated record.
    folder = tempfile.mkdtemp(prefix="rawcsv-")
    with open(os.path.join(folder, "posts.csv"), "w", encoding="utf-8") as fh:
        fh.write(RAW_CSV)
    out = tempfile.mkdtemp(prefix="converted-")
    rows = {r.post_id: r for r in convert_raw_posts(spark, folder, out).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert (rows[1].body_length, rows[2].body_length, rows[3].body_length) == (10, 5, 5)
    assert rows[1].title == "" and rows[1].answer_count is None and rows[1].tag2 == "Spark"
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert len(rejects) == 1 and rejects[0].record.startswith("4,")


def test_owner_counts_stream_restarts_without_double_counting(spark, sf001):
    raw = px.posts(spark, sf001)
    base = tempfile.mkdtemp(prefix="stream-")
    source, table, checkpoint = f"{base}/in", f"{base}/table", f"{base}/cp"
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    parts[0].write.parquet(f"{source}/a")
    parts[1].write.mode("append").parquet(f"{source}/a")
    owner_counts_stream(spark, f"{source}/a", raw.schema, table, checkpoint)
    parts[2].write.mode("append").parquet(f"{source}/a")
    owner_counts_stream(spark, f"{source}/a", raw.schema, table, checkpoint)
    result = owner_counts_stream(spark, f"{source}/a", raw.schema, table, checkpoint)
    got = sorted(tuple(r) for r in result.collect())
    expected = sorted(tuple(r) for r in px.owner_closed_counts(spark, sf001).collect())
    assert got == expected


def test_sparse_logistic_equals_newton(spark):
    """The 0/1 rows are made up, with overlapping classes."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(600):
        marker = rng.random() < (0.7 if i % 2 else 0.2)
        active = sorted({int(j) for j in rng.integers(0, 6, 3)} | ({6} if marker else set()))
        rows.append((active, float(i % 2), [-1, i % 3]))
    got = fit_logistic_sparse(spark.createDataFrame(rows, "indices array<int>, label double, models array<int>"), 7, "models")
    assert set(got) == {-1, 0, 1, 2}
    for model, weights in got.items():
        mine = [r for r in rows if model in r[2]]
        x = np.array([[float(j in r[0]) for j in range(7)] for r in mine])
        assert weights == pytest.approx(newton_logistic(x, np.array([r[1] for r in mine])), abs=2e-3)


def test_converted_text_keeps_its_line_breaks(spark, tmp_path):
    """The post is made up; its tags hold line breaks, backslashes, commas and quotes."""
    tags = ["a\nb", "c\\n\r\n", 'd,"e"', "\\s", None]
    rows = [(1, "2013-01-02", 5, "2012-01-02", 1, 2, "", 10, *tags, None, "open")]
    names = "post_id long, created_at string, owner_id long, owner_created_at string, reputation int, answer_count int, title string, body_length int"
    names += ", tag1 string, tag2 string, tag3 string, tag4 string, tag5 string, closed_at string, status string"
    write_converted_csv(spark.createDataFrame(rows, names), f"{tmp_path}/converted")
    assert spark.read.text(f"{tmp_path}/converted").count() == 1
    got = read_converted_posts(spark, f"{tmp_path}/converted", str(tmp_path)).first()
    assert [got[f"tag{i}"] for i in range(1, 6)] == tags and got.status == "open"


def test_keyed_table_skips_a_half_written_version(spark):
    from labelscope.sources.keyed_table import committed_versions, upsert

    table = tempfile.mkdtemp(prefix="keyed-") + "/t"
    first = spark.createDataFrame([(1, "a", 0), (2, "b", 0)], "k int, v string, o int")
    upsert(spark, table, first, ["k"], "o", "b0")
    # A version folder without its note, as a stopped run would leave it.
    spark.createDataFrame([(9, "stale", 0)], "k int, v string, o int").write.parquet(f"{table}/v=2")
    second = spark.createDataFrame([(2, "c", 1), (3, "d", 1)], "k int, v string, o int")
    result = upsert(spark, table, second, ["k"], "o", "b1")
    assert sorted((r.k, r.v) for r in result.collect()) == [(1, "a"), (2, "c"), (3, "d")]
    assert committed_versions(spark, table) == [1, 3]
    again = upsert(spark, table, second, ["k"], "o", "b1")
    assert sorted((r.k, r.v) for r in again.collect()) == [(1, "a"), (2, "c"), (3, "d")]
