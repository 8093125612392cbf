"""Rank statistics from sketches against exact ones."""

import pytest
from pyspark.sql import functions as F

from labelscope.operators.ranks import rank_auc
from labelscope.operators.score_sketches import auc_from_sketches, merged, sketched
from labelscope.streaming.jobs import model_auc_sketch_stream


@pytest.fixture(scope="module")
def rows(spark):
    """Scores made up for the test: one model without ties, one with few distinct scores, one without negatives."""
    base = spark.range(400_000).withColumn("positive", F.xxhash64("id") % 7 == 0)
    noise = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(100_003)) / 100_003
    smooth = noise + F.when(F.col("positive"), 0.2).otherwise(0)
    return (
        base.select("id", F.lit("smooth").alias("model"), "positive", smooth.alias("score"))
        .unionByName(base.select("id", F.lit("tied").alias("model"), "positive", F.floor(smooth * 5).cast("double").alias("score")))
        .unionByName(base.filter("positive").select("id", F.lit("sure").alias("model"), "positive", smooth.alias("score")))
    )


def close(found, exact):
    found, exact = ({r["model"]: r for r in df.collect()} for df in (found, exact))
    assert set(found) == set(exact)
    for model, r in exact.items():
        assert (found[model].n_pos, found[model].n_neg) == (r.n_pos, r.n_neg)
        assert found[model].u_approx == (None if r.u is None else pytest.approx(r.u, abs=0.004))


def test_merged_parts_are_close_and_stay_small(rows):
    parts = sketched(rows.withColumn("part", F.col("id") % 9), ["model", "part"])
    whole = merged(parts, ["model"])
    close(auc_from_sketches(whole, ["model"]), rank_auc(rows, "score", "positive", ["model"]))
    assert whole.agg(F.max(F.length("sketch"))).first()[0] < 150_000


def test_stream_goes_on_after_a_stop(spark, rows, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("scores", "table", "checkpoint"))
    stored = rows.select("id", "model", F.col("positive").cast("double").alias("label"), "score")
    for remainder in (0, 1):
        stored.filter(F.col("id") % 2 == remainder).coalesce(2).write.mode("append").parquet(source)
        found = model_auc_sketch_stream(spark, source, stored.schema, table, checkpoint)
    close(found, rank_auc(rows, "score", "positive", ["model"]))
