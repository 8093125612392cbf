"""How long posts stay open before they are closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.plans.posts import closed_label, kept_posts, posts_latest_upsert, prior_closed_counts
from labelscope.session import shared_dir


def _utc_day(instant: str) -> Column:
    return F.floor(F.unix_seconds(F.col(instant)) / 86400)


def time_to_close(kept: DataFrame) -> DataFrame:
    """Share of posts still open after so many days, for owners with and without earlier closings.

    ``kept`` holds one row per post with parsed dates (:func:`kept_posts`). Posts
    that are still open count as at risk up to the last day of the data, so
    young posts do not make closing look rare. Closed posts without a closing
    date, or with one on a day before their creation, say nothing about the time
    and are left out, but still count as earlier closings of their owner.
    Returns a row per group and number of days after which posts were closed.
    """
    last_day = kept.agg(F.max(F.greatest(_utc_day("created_ts"), _utc_day("closed_ts")))).first()[0]
    closed = closed_label() == 1
    # A post whose own closing date precedes its creation is among the earlier closings counted.
    own = F.coalesce((F.col("closed_ts") < F.col("created_ts")).cast("int"), F.lit(0))
    until = F.when(closed, _utc_day("closed_ts")).otherwise(F.lit(last_day))
    lifetimes = prior_closed_counts(kept).select(
        (F.col("prior_closed_count") > own).alias("prior_closed"), (until - _utc_day("created_ts")).cast("int").alias("day"), closed.alias("closed")
    ).filter("day >= 0")

    # From here on there is at most one row per group and day.
    days = lifetimes.groupBy("prior_closed", "day").agg(F.count(F.lit(1)).alias("ended"), F.count_if("closed").alias("closed"))
    group = Window.partitionBy("prior_closed")
    later = group.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = group.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.withColumn("at_risk", F.sum("ended").over(later)).filter("closed > 0")
        .withColumn("open_share", F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far))
        .select("prior_closed", "day", "at_risk", "closed", "open_share")
    )


def posts_time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the posts in their latest state stayed open, by whether the owner had posts closed before."""
    shared_dir(spark)
    return time_to_close(kept_posts(posts_latest_upsert(spark, data_dir)).drop("title", "body").checkpoint())
