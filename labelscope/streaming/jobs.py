"""Streaming jobs: running counts and evaluation kept up to date as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelscope.operators.metrics import confusion_counts
from labelscope.operators.ranks import truncated_is_one, u_from_counts, usable
from labelscope.operators.score_sketches import auc_from_sketches, sketched
from labelscope.plans.posts import closed_label, kept_posts
from labelscope.sources.keyed_table import latest, merge_sum, upsert


def _run(query_writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _new_files(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    """Stream of the rows of arriving files, with the path of each row's file as ``_file``."""
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return rows.select("*", F.col("_metadata.file_path").alias("_file"))


def _upsert_each_batch(spark: SparkSession, table: str, keys: list[str]):
    """Replace the stored rows of keys that a batch changed.

    Batch numbers start again with each checkpoint, so they count together with
    the id that the stream keeps in its checkpoint.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        upsert(spark, table, batch.withColumn("_order", F.lit(batch_id)), keys, "_order", f"{stream}/{batch_id}")

    return apply


def owner_counts_stream(
    spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Per-owner post and closed-post counts over a stream of raw post files.

    Rows failing validation are dropped; repeats count. Each micro-batch adds
    its counts to the keyed table at ``table``, where every file counts once.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("_file", "owner_id").agg(
            F.count(F.lit(1)).alias("n_posts"), F.sum(closed_label()).cast("long").alias("closed_count")
        )
        merge_sum(spark, table, counts, ["owner_id"], ["n_posts", "closed_count"], source="_file")

    # A batch reads every column of its stream, so titles and bodies are left out here.
    rows = kept_posts(_new_files(spark, source, schema, files_per_batch)).select("_file", "owner_id", "status")
    _run(rows.writeStream.foreachBatch(apply), checkpoint)
    return latest(spark, table)[1].select("owner_id", "n_posts", "closed_count")


# A time of day exactly as exported: yyyy-MM-dd HH:mm:ss.
INCIDENT_TIME = r"^(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"


def incident_timestamp(c: str = "occurred_at") -> F.Column:
    """UTC timestamp of an exactly formatted incident time, else null."""
    def part(i: int) -> F.Column:
        return F.regexp_extract(F.col(c), INCIDENT_TIME, i).cast("int")

    ts = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit("UTC"))
    return F.when(F.col(c).rlike(INCIDENT_TIME), ts)


def incidents_hourly_stream(
    spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Distinct reports per district and hour over a stream of incident files.

    Reports are deduplicated on incident_id in streaming state with no
    watermark, so a report arriving years late still counts exactly once. A new
    checkpoint counts the source anew and replaces the stored counts.
    """
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    timed = rows.withColumn("_ts", incident_timestamp()).filter(F.col("_ts").isNotNull())
    unique = timed.dropDuplicates(["incident_id"])
    counts = unique.groupBy("district", F.date_trunc("hour", "_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        _upsert_each_batch(spark, table, ["district", "window_start"])
    )
    _run(writer, checkpoint)
    return latest(spark, table)[1].select("district", "window_start", "n")


def token_counts_stream(
    spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Ingredient token counts over a stream of recipe files, every file counted once."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("_file", "token").agg(F.count(F.lit(1)).alias("n"))
        merge_sum(spark, table, counts, ["token"], ["n"], source="_file")

    rows = _new_files(spark, source, schema, files_per_batch)
    tokens = rows.select("_file", F.explode("ingredients").alias("token")).filter(
        F.col("token").isNotNull() & (F.col("token") != "")
    )
    _run(tokens.writeStream.foreachBatch(apply), checkpoint)
    return latest(spark, table)[1].select("token", "n")


def model_auc_stream(
    spark: SparkSession, source: str, schema: T.StructType, tables: str, checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Rank statistic and confusion counts per model over a stream of score files.

    Each micro-batch adds its per-(model, score) class counts and per-model
    confusion counts into two keyed tables; U is recomputed from the score
    counts, which is exact because U depends only on them.
    """
    from labelscope.plans.model_scores import hard_prediction

    rows = _new_files(spark, source, schema, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        used = batch.filter(F.col("label").isNotNull() & usable("score")).withColumn(
            "positive", truncated_is_one("label")
        )
        counts = used.groupBy("_file", "model", "score").agg(
            F.count_if("positive").cast("long").alias("_p"),
            F.count_if(~F.col("positive")).cast("long").alias("_q"),
        )
        merge_sum(spark, f"{tables}/score_counts", counts, ["model", "score"], ["_p", "_q"], source="_file")
        conf = confusion_counts(
            used.select("_file", "model", hard_prediction().alias("pred"), F.col("positive").alias("act")),
            "pred", "act", by=["_file", "model"],
        )
        merge_sum(spark, f"{tables}/confusion", conf, ["model"], ["tp", "fp", "fn", "tn"], source="_file")

    _run(rows.writeStream.foreachBatch(apply), checkpoint)
    counts = latest(spark, f"{tables}/score_counts")[1]
    conf = latest(spark, f"{tables}/confusion")[1]
    u = u_from_counts(counts, "score", ["model"])
    return u.join(conf, "model", "full").select(
        "model", "n_pos", "n_neg", "u", "tp", "fp", "fn", "tn"
    )


def model_auc_sketch_stream(
    spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Rank statistic per model over a stream of score files, within a small error.

    The stream's state is one quantile sketch per model and class, whatever the
    number of scores; :func:`model_auc_stream` is exact but keeps every distinct
    score. A new checkpoint starts from the first file and replaces the stored
    sketches.
    """
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    used = rows.filter(F.col("label").isNotNull() & usable("score")).withColumn("positive", truncated_is_one("label"))
    writer = sketched(used, ["model"]).writeStream.outputMode("update").foreachBatch(
        _upsert_each_batch(spark, table, ["model", "positive"])
    )
    _run(writer, checkpoint)
    return auc_from_sketches(latest(spark, table)[1], ["model"])
