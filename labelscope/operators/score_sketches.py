"""The rank statistic U from quantile sketches, whose size does not grow with the scores.

A sketch of the positives' scores and one of the negatives' are all that is
kept. Sketches of parts of the data merge into a sketch of the whole, so they
suit streams and totals over stored parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.operators.ranks import rank_auc

#: Size of a sketch (about 100 KB at most). With 99 percent probability ranks are off by at most 0.13 percent of the rows.
SKETCH_SIZE = 4096
#: Quantiles read from each sketch. U is off by at most 1 / POINTS plus both sketches' errors, 0.004 in all.
POINTS = 1000


def sketched(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Number of rows ``n`` and ``sketch`` of ``score`` per ``by`` and ``positive``."""
    sketch = F.kll_sketch_agg_double(F.col("score").cast("double"), F.lit(SKETCH_SIZE))
    return rows.groupBy(*by, "positive").agg(F.count(F.lit(1)).alias("n"), sketch.alias("sketch"))


def merged(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sketches of parts of the data, put together per ``by`` and ``positive``."""
    return sketches.groupBy(*by, "positive").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))


def auc_from_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """``n_pos``, ``n_neg`` (exact) and ``u_approx`` per ``by``; null where a class is empty."""
    levels = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    sample = sketches.select(*by, "positive", F.explode(F.kll_sketch_get_quantile_double("sketch", levels)).alias("score"))
    u = rank_auc(sample, "score", "positive", by).select(*by, F.col("u").alias("u_approx"))
    sizes = sketches.groupBy(*by).agg(
        F.sum(F.when(F.col("positive"), F.col("n")).otherwise(0)).alias("n_pos"),
        F.sum(F.when(F.col("positive"), 0).otherwise(F.col("n"))).alias("n_neg"),
    )
    return sizes.join(u, list(by))
