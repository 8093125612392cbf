"""Side outputs (reject tables, reports, text exports) cover their inputs exactly."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from labelscope.plans import incidents as ix
from labelscope.plans import model_scores as ms
from labelscope.plans import posts as px
from labelscope.plans import vectors as vx


def test_post_good_and_bad_tables(spark, odd):
    out = tempfile.mkdtemp(prefix="split-")
    flags = px.posts_malformed_split(spark, odd, out_dir=out).collect()
    good = spark.read.parquet(f"{out}/good").count()
    bad = spark.read.parquet(f"{out}/bad")
    assert good + bad.count() == len(flags) == px.posts(spark, odd).count()
    assert good == sum(1 for r in flags if r.ok)
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_incident_rejects_and_libsvm(spark, odd):
    out = tempfile.mkdtemp(prefix="incidents-")
    kept = ix.incidents_libsvm_convert(spark, odd, out_dir=out).count()
    rejects = spark.read.parquet(f"{out}/rejects")
    assert kept + rejects.count() == ix.incidents(spark, odd).count()
    back = spark.read.format("libsvm").option("numFeatures", 7).load(f"{out}/libsvm")
    assert back.count() == kept


def test_vector_quarantine(spark, odd):
    out = tempfile.mkdtemp(prefix="quarantine-")
    valid = vx.vector_libsvm_read(spark, odd, out_dir=out).count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert valid + quarantined == spark.read.parquet(f"{odd}/vector_lines.parquet").count()


def test_fold_report(spark, odd):
    out = tempfile.mkdtemp(prefix="folds-")
    pooled = {r.model: r.n_oof for r in ms.model_pooled_fold_auc(spark, odd, out_dir=out).collect()}
    per_fold = spark.read.parquet(f"{out}/fold_counts").groupBy("model").agg(F.sum("n").alias("n")).collect()
    assert {r.model: r.n for r in per_fold} == pooled
