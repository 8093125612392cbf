"""Keyed tables take up every new file once, whichever run or checkpoint brings it.

The rows are made up for these tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from labelscope.plans.posts import posts_latest_upsert
from labelscope.streaming import jobs


def test_a_second_input_and_new_files_replace_older_posts(spark, tmp_path):
    table = str(tmp_path / "table")

    def write(folder: str, title: str, ids: list[int]) -> str:
        rows = spark.createDataFrame([(i, title) for i in ids], "post_id long, title string")
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{folder}/posts.parquet")
        return f"{tmp_path}/{folder}"

    def titles(folder: str) -> dict[int, str]:
        return {r.post_id: r.title for r in posts_latest_upsert(spark, folder, table).collect()}

    assert titles(write("z", "old", [1, 2])) == {1: "old", 2: "old"}
    # The second folder sorts before the first and still wins.
    assert titles(write("a", "new", [2, 3])) == {1: "old", 2: "new", 3: "new"}
    assert titles(write("z", "late", [1])) == {1: "late", 2: "new", 3: "new"}
    assert titles(f"{tmp_path}/a") == {1: "late", 2: "new", 3: "new"}


def test_a_new_checkpoint_on_an_old_table_counts_each_recipe_once(spark, tmp_path):
    source = str(tmp_path / "recipes")
    rows = spark.createDataFrame([(["salt", "rice"],), (["salt"],)], "ingredients array<string>")

    def counts(checkpoint: str) -> dict[str, int]:
        out = jobs.token_counts_stream(spark, source, rows.schema, f"{tmp_path}/t", f"{tmp_path}/{checkpoint}")
        return {r.token: r.n for r in out.collect()}

    rows.coalesce(1).write.parquet(source)
    assert counts("one") == {"salt": 2, "rice": 1}
    rows.coalesce(1).write.mode("append").parquet(source)
    assert counts("two") == {"salt": 4, "rice": 2}
    assert counts("one") == {"salt": 4, "rice": 2}


def test_a_new_checkpoint_replaces_hourly_counts(spark, tmp_path):
    source = str(tmp_path / "incidents")
    rows = spark.range(3).select(
        F.col("id").alias("incident_id"), F.lit("north").alias("district"), F.lit("2015-05-01 10:20:30").alias("occurred_at")
    )

    def count(checkpoint: str) -> list[int]:
        out = jobs.incidents_hourly_stream(spark, source, rows.schema, f"{tmp_path}/t", f"{tmp_path}/{checkpoint}")
        return [r.n for r in out.collect()]

    rows.coalesce(1).write.parquet(source)
    assert count("one") == [3]
    rows.withColumn("incident_id", F.col("incident_id") + 2).coalesce(1).write.mode("append").parquet(source)
    assert count("two") == [5]
