"""Joins and scans whose tables grow with the input: nothing large goes through the driver or one task."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from labelscope.operators.prefix import running_totals
from labelscope.plans import posts as px
from labelscope.plans.posts import fit_tag_topics, topic_scores
from labelscope.sources import posts_csv


def test_one_csv_file_is_read_by_several_tasks(spark, tmp_path, monkeypatch):
    bodies = ["plain", 'two\nlines, ""quoted""', "\n\nblank lines\r\n", 'a ""\n"" b', ""]
    lines = [f'{i},,{i},,,,t,"{bodies[i % 5]}",x,,,,,,open' for i in range(200)]
    lines[7] = "7,,"
    file = tmp_path / "posts.csv"
    file.write_bytes("\n".join([",".join(posts_csv.RAW_COLUMNS), *lines[:50], "", *lines[50:]]).encode() + b"\r\n")
    scans = []

    def noted(df, *args, **kwargs):
        scans.append(df.rdd.getNumPartitions())
        return posts_csv_totals(df, *args, **kwargs)

    posts_csv_totals = posts_csv.running_totals
    monkeypatch.setattr(posts_csv, "running_totals", noted)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        rows = {r.post_id: r for r in posts_csv.read_raw_posts(spark, str(file)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert scans[0] > 5
    assert len(rows) == 200 and rows["7"]._corrupt_record == "7,,"
    for i in set(range(200)) - {7}:
        assert (rows[str(i)].body or "") == bodies[i % 5].replace('""', '"')
        assert rows[str(i)].status == "open" and rows[str(i)]._corrupt_record is None


def test_tasks_on_a_csv_file_do_not_grow_with_it(spark, tmp_path):
    file = tmp_path / "posts.csv"
    lines = [f'{i},,{i},,,,t,{"plain" if i % 2 else chr(34) + "two" + chr(10) + "lines" + chr(34)},x,,,,,,open' for i in range(1000)]
    file.write_text("\n".join([",".join(posts_csv.RAW_COLUMNS), *lines]))
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        per_task = posts_csv.read_raw_posts(spark, str(file)).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sum(r["count"] for r in per_task) == 1000
    assert max(r["count"] for r in per_task) < 100


def test_running_totals_keep_ranges_in_tasks_of_their_own(spark):
    rows = spark.range(0, 4000, 1, 4).select("id", F.lit(1).alias("one"))
    totals = running_totals(rows, "id", {"before": "one"}, ranges=20)
    per_task = totals.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(per_task) == 20 and max(r["count"] for r in per_task) < 400
    assert totals.filter("before <> id").count() == 0


def test_running_totals_in_given_ranges_read_the_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    # Tasks hold ranges 0 to 3 of two groups, one of which has no name.
    rows = spark.range(0, 400, 1, 4).selectExpr("id", "IF(id % 2 = 0, 'even', NULL) AS name", "id DIV 100 AS part", "NULLIF(id % 7, 0) AS n")
    expected = {i: sum(j % 7 for j in range(i % 2, i, 2)) for i in range(400)}
    totals = running_totals(rows.mapInArrow(counted, rows.schema), "id", {"before": "n"}, by=["name"], range_col="part")
    assert {r.id: r.before for r in totals.collect()} == expected
    assert computed.value == 400
    up_to = running_totals(rows, "id", {"upto": "n"}, by=["name"], range_col="part", inclusive=True)
    assert {r.id: r.upto for r in up_to.collect()} == {i: n + i % 7 for i, n in expected.items()}


def test_csv_records_of_odd_files(spark, tmp_path):
    """The files are made up: one ends within quotes, one has only a header, one repeats a record."""
    (tmp_path / "a.csv").write_bytes(b'h\n1,"x\n\ny"\r\n\n2,"open\n3')
    (tmp_path / "b.csv").write_bytes(b"h\n")
    (tmp_path / "c.csv").write_bytes(b'h\n4\n4\n5,"p\r\nq","r\ns"\n4\n5,"p\r\nq","r\ns"\n')
    (tmp_path / "d.csv").write_bytes(b"")
    for size in ("8", "100"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            records = sorted(r.record for r in posts_csv.csv_records(spark, str(tmp_path)).collect())
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert records == ['1,"x\n\ny"', '2,"open\n3', "4", "4", "4", *['5,"p\r\nq","r\ns"'] * 2]


def test_topic_fit_computes_its_documents_once(spark):
    posts = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", None), ("c", "a")] * 5, "tag1 string, tag2 string").selectExpr(
        "*", *[f"CAST(NULL AS string) AS tag{i}" for i in (3, 4, 5)]
    )
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    vocabulary = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "tag string, tag_id int")
    weights = fit_tag_topics(posts.mapInArrow(counted, posts.schema), vocabulary, iterations=2)
    assert computed.value == 20
    assert {r.tag: round(r.n) for r in weights.groupBy("tag").agg(F.sum("weight").alias("n")).collect()} == {"a": 15, "b": 10, "c": 10}


def test_a_post_batch_is_read_once(spark, tmp_path):
    """The posts are made up: some are repeated, without an owner or status, or have a date that is none."""
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    names = "post_id long, created_at string, owner_id long, owner_created_at string, reputation int, answer_count int, title string, body string"
    names += ", tag1 string, tag2 string, tag3 string, tag4 string, tag5 string, closed_at string, status string"

    def batch(*rows):
        posts = [(i, day, owner, "2012-01-02", None, 1, "t", "a,b", "x", "", None, None, None, None, status) for i, day, owner, status in rows]
        df = spark.createDataFrame(posts, names)
        return df.mapInArrow(counted, df.schema)

    day = "2012-01-03"
    first = batch((1, day, 7, "open"), (2, day, 7, None), (2, day, 7, None), (3, day, None, "open"), (4, "n/a", 7, "closed"))
    px.apply_post_batch(spark, f"{tmp_path}/t", first, "a")
    px.apply_post_batch(spark, f"{tmp_path}/t", batch((5, None, 7, "open")), "none")
    result = px.apply_post_batch(spark, f"{tmp_path}/t", batch((1, day, 7, "closed"), (6, day, 8, "open")), "b")
    assert computed.value == 8
    got = sorted((r.post_id, r.owner_id, r.closed_count, r.label, r.body_length, r.tag2) for r in result.collect())
    assert got == [(1, 7, 3, 0, 5, None), (1, 7, 3, 1, 5, None), (2, 7, 3, 1, 5, None), (2, 7, 3, 1, 5, None), (6, 8, 0, 0, 5, None)]
