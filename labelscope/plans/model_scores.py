"""Jobs over stored classifier scores (``model_scores``).

Each row is one score of one model for one example, with the true label and
the held-out fold it was scored in (null for in-sample scores). The jobs rank
the scores, draw ROC curves, count hard-prediction outcomes and pool
cross-validated scores, all per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.operators.metrics import (
    classification_metrics,
    confusion_counts,
    row_cross_entropy,
)
from labelscope.operators.prefix import with_row_index
from labelscope.operators.ranks import midranks, rank_auc, truncated_is_one, usable
from labelscope.operators.roc import area_from_groups, roc_curve, roc_groups
from labelscope.session import output_dir
from labelscope.sources.sinks import write_table
from labelscope.sources.tables import read_table

MARGIN_MODELS = ("svm",)  # models whose score is a margin, thresholded at 0
ROC_BINS = 20


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def evaluable(df: DataFrame) -> DataFrame:
    """Rows that can be evaluated: a label and a score that is not NaN.

    Adds ``positive``: the label truncated toward zero equals 1.
    """
    return df.filter(F.col("label").isNotNull() & usable("score")).withColumn(
        "positive", truncated_is_one("label")
    )


def hard_prediction(model: str = "model", score: str = "score") -> F.Column:
    """Class 1 when the score passes the model's threshold (0 for margins, else 0.5)."""
    threshold = F.when(F.col(model).isin(*MARGIN_MODELS), 0.0).otherwise(0.5)
    return F.col(score) > threshold


def model_score_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free 0-based position of every score row in score_id order."""
    rows = scores(spark, data_dir).select("score_id")
    return with_row_index(rows, "score_id", name="idx")


def model_score_midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ascending midrank of each score within its model (null for null/NaN)."""
    rows = scores(spark, data_dir).select("score_id", "model", "score")
    return midranks(rows, "score", by=["model"]).select("score_id", "model", "midrank")


def model_rank_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilcoxon-Mann-Whitney U of each model's scores against the label."""
    rows = evaluable(scores(spark, data_dir)).select("model", "score", "positive")
    return rank_auc(rows, "score", "positive", by=["model"])


QUANTILE_POINTS = 1000
QUANTILE_ACCURACY = 10000


def model_rank_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """U of each model from bounded-size quantile sketches of both classes.

    Each class's scores are summarised by m = 1000 approximate quantiles at
    levels (i - 0.5)/m with rank error at most 1/10000; U is then computed
    exactly between the two m-point samples. The Kolmogorov distance of each
    sample to its class is at most 1/(2m) + 1/10000, and U moves by at most
    the sum of the two distances, so the error is below 0.0013 whatever the
    input size, distribution or ties. Memory per group is bounded by the
    sketch size, not by the rows.
    """
    rows = evaluable(scores(spark, data_dir)).select("model", "score", "positive")
    levels = [(i - 0.5) / QUANTILE_POINTS for i in range(1, QUANTILE_POINTS + 1)]
    sketch = rows.groupBy("model", "positive").agg(
        F.percentile_approx("score", levels, QUANTILE_ACCURACY).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    sample = sketch.select("model", "positive", F.explode("q").alias("score"))
    approx = rank_auc(sample, "score", "positive", by=["model"]).select(
        "model", F.col("u").alias("u_approx")
    )
    sizes = rows.groupBy("model").agg(
        F.count_if("positive").cast("long").alias("n_pos"),
        F.count_if(~F.col("positive")).cast("long").alias("n_neg"),
    )
    return sizes.join(approx, "model", "left").select(
        "model",
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("u_approx")).alias(
            "u_approx"
        ),
    )


def model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's ROC points, down-sampled globally to about 20 bins."""
    rows = evaluable(scores(spark, data_dir)).select("model", "score", "positive")
    return roc_curve(rows, "score", "positive", by=["model"], bins=ROC_BINS)


def model_roc_curve_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's full ROC curve, one point per distinct score."""
    rows = evaluable(scores(spark, data_dir)).select("model", "score", "positive")
    return roc_curve(rows, "score", "positive", by=["model"], bins=0)


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under each model's 20-bin and exact ROC curves.

    Both areas come from one shared per-score count table; models with an
    empty class get nulls.
    """
    rows = evaluable(scores(spark, data_dir)).select("model", "score", "positive")
    binned = area_from_groups(
        roc_groups(rows, "score", "positive", ["model"], ROC_BINS), ["model"]
    ).withColumnRenamed("auc", "auc_binned")
    exact = area_from_groups(
        roc_groups(rows, "score", "positive", ["model"], 0), ["model"]
    ).withColumnRenamed("auc", "auc_exact")
    models = scores(spark, data_dir).select("model").distinct()
    return (
        models.join(binned, "model", "left")
        .join(exact, "model", "left")
        .select("model", "auc_binned", "auc_exact")
    )


def _confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = evaluable(scores(spark, data_dir)).select(
        "model", hard_prediction().alias("predicted"), F.col("positive").alias("actual")
    )
    return confusion_counts(rows, "predicted", "actual", by=["model"])


def model_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, fn, tn of each model's hard predictions against the label."""
    return _confusion(spark, data_dir).select("model", "tp", "fp", "fn", "tn")


def model_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class precision and class-weighted F1 of each model."""
    return classification_metrics(_confusion(spark, data_dir), by=["model"])


def model_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed cross-entropy of each probability model against 0/1 labels."""
    rows = scores(spark, data_dir).filter(
        ~F.col("model").isin(*MARGIN_MODELS)
        & F.col("label").isin(0.0, 1.0)
        & usable("score")
    )
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(row_cross_entropy(F.col("score"), F.col("label"))).alias("cross_entropy"),
    )


def model_fold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positives per model and fold; in-sample rows form the null fold."""
    rows = scores(spark, data_dir)
    return rows.groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(truncated_is_one("label")).cast("long").alias("n_pos"),
    )


def model_calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out probability against the observed positive share, in ten score ranges.

    Range b holds scores from b/10 up to, but without, (b + 1)/10; a score of 1
    is in range 9. ``calibration_error`` is a model's mean absolute gap,
    weighted by rows. Margins and scores outside 0 to 1 are no probabilities
    and are left out.
    """
    rows = evaluable(scores(spark, data_dir)).filter(
        ~F.col("model").isin(*MARGIN_MODELS) & F.col("fold").isNotNull() & F.col("score").between(0, 1)
    )
    # Compared with the bounds themselves: score * 10 may round up to the next range.
    bounds = F.array(*[F.lit(b / 10) for b in range(1, 10)])
    bins = rows.groupBy("model", F.size(F.filter(bounds, lambda b: F.col("score") >= b)).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("positive").cast("int")).alias("positive_share"),
    )
    model = Window.partitionBy("model")
    return bins.withColumn("gap", F.col("mean_score") - F.col("positive_share")).withColumn(
        "calibration_error", F.sum(F.abs("gap") * F.col("n")).over(model) / F.sum("n").over(model)
    )


def model_pooled_fold_auc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One U per model over all out-of-fold scores pooled together.

    Pooling ranks every held-out score against every other, which is what a
    deployed model faces; a mean of per-fold values would not. The per-fold
    row counts are written to ``<out_dir>/fold_counts`` as a report.
    """
    rows = evaluable(scores(spark, data_dir).filter(F.col("fold").isNotNull())).select(
        "model", "fold", "score", "positive"
    )
    out = output_dir(spark, "model_pooled_fold_auc", out_dir)
    write_table(rows.groupBy("model", "fold").agg(F.count(F.lit(1)).alias("n")), f"{out}/fold_counts")
    pooled = rank_auc(rows, "score", "positive", by=["model"])
    return pooled.select(
        "model",
        (F.col("n_pos") + F.col("n_neg")).alias("n_oof"),
        F.col("u").alias("pooled_u"),
    )


# Reference SQL (DuckDB) for the jobs above, written with a different
# formulation (window ranks and rank sums) as an independent check.

_USED_SCORES = """
    SELECT model, score, CAST(TRUNC(label) AS BIGINT) = 1 AS pos
    FROM model_scores
    WHERE label IS NOT NULL AND score IS NOT NULL AND (isfinite(score) OR isinf(score))
"""

SCORE_ROW_INDEX_SQL = """
SELECT score_id, (row_number() OVER (ORDER BY score_id) - 1)::BIGINT AS idx
FROM model_scores
"""

SCORE_MIDRANKS_SQL = """
WITH s AS (
  SELECT score_id, model, score,
         score IS NOT NULL AND (isfinite(score) OR isinf(score)) AS ok
  FROM model_scores
)
SELECT score_id, model,
       CASE WHEN ok THEN
         (rank() OVER (PARTITION BY model, ok ORDER BY score) - 1)
         + (count(*) OVER (PARTITION BY model, ok, score) + 1) / 2.0
       END::DOUBLE AS midrank
FROM s
"""

RANK_AUC_SQL = f"""
WITH r AS ({_USED_SCORES}),
k AS (
  SELECT model, pos,
         rank() OVER (PARTITION BY model ORDER BY score)
         + (count(*) OVER (PARTITION BY model, score) - 1) / 2.0 AS midrank
  FROM r
),
t AS (
  SELECT model,
         count(*) FILTER (WHERE pos) AS n_pos,
         count(*) FILTER (WHERE NOT pos) AS n_neg,
         sum(CASE WHEN pos THEN midrank ELSE 0 END) AS rank_sum
  FROM k GROUP BY model
)
SELECT model, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN
         (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos::DOUBLE * n_neg)
       END AS u
FROM t
"""


def _roc_points_sql(bins: int) -> str:
    step = "1" if bins == 0 else f"CASE WHEN k // {bins} < 2 THEN 1 ELSE k // {bins} END"
    return f"""
WITH r AS ({_USED_SCORES}),
d AS (
  SELECT model, score, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS q
  FROM r GROUP BY model, score
),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY model ORDER BY score DESC) - 1 AS idx,
    count(*) OVER (PARTITION BY model) AS k,
    sum(p) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cp,
    sum(q) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cq,
    sum(p) OVER (PARTITION BY model) AS n_pos,
    sum(q) OVER (PARTITION BY model) AS n_neg
  FROM d
),
pts AS (
  SELECT model, (idx // ({step}) + 1)::INT AS point,
         max(cp)::DOUBLE / any_value(n_pos) AS tpr,
         max(cq)::DOUBLE / any_value(n_neg) AS fpr
  FROM o WHERE n_pos > 0 AND n_neg > 0 GROUP BY model, point
)
SELECT model, point, fpr, tpr FROM pts
UNION ALL SELECT model, 0, 0.0, 0.0 FROM pts GROUP BY model
"""


ROC_CURVE_SQL = _roc_points_sql(20)
ROC_CURVE_EXACT_SQL = _roc_points_sql(0)


def _trapezoid_sql(points_sql: str, name: str) -> str:
    return f"""
SELECT model, sum((fpr - prev_fpr) * (tpr + prev_tpr) / 2) AS {name}
FROM (
  SELECT model, fpr, tpr,
         lag(fpr) OVER (PARTITION BY model ORDER BY point) AS prev_fpr,
         lag(tpr) OVER (PARTITION BY model ORDER BY point) AS prev_tpr
  FROM ({points_sql})
) GROUP BY model
"""


ROC_AUC_SQL = f"""
SELECT m.model, b.auc_binned, e.auc_exact
FROM (SELECT DISTINCT model FROM model_scores) m
LEFT JOIN ({_trapezoid_sql(ROC_CURVE_SQL, 'auc_binned')}) b USING (model)
LEFT JOIN ({_trapezoid_sql(ROC_CURVE_EXACT_SQL, 'auc_exact')}) e USING (model)
"""

_CONFUSION_SQL = """
SELECT model,
  count(*) FILTER (WHERE pred AND pos)::BIGINT AS tp,
  count(*) FILTER (WHERE pred AND NOT pos)::BIGINT AS fp,
  count(*) FILTER (WHERE NOT pred AND pos)::BIGINT AS fn,
  count(*) FILTER (WHERE NOT pred AND NOT pos)::BIGINT AS tn
FROM (
  SELECT model, CAST(TRUNC(label) AS BIGINT) = 1 AS pos,
         score > CASE WHEN model = 'svm' THEN 0.0 ELSE 0.5 END AS pred
  FROM model_scores
  WHERE label IS NOT NULL AND score IS NOT NULL AND (isfinite(score) OR isinf(score))
) GROUP BY model
"""

CONFUSION_COUNTS_SQL = _CONFUSION_SQL

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({_CONFUSION_SQL}),
f AS (
  SELECT model, tp, fp, fn, tn,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS p1,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS r1,
    CASE WHEN tn + fn > 0 THEN tn::DOUBLE / (tn + fn) END AS p0,
    CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) END AS r0
  FROM c
)
SELECT model, p1 AS precision,
  (coalesce(CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) END, 0) * (tp + fn)
   + coalesce(CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) END, 0) * (tn + fp))
  / (tp + fp + fn + tn) AS weighted_f1
FROM f
"""

CROSS_ENTROPY_SQL = """
SELECT model, count(*)::BIGINT AS n,
  sum(CASE WHEN score IN (0.0, 1.0) AND score = label THEN 0.0
           WHEN score IN (0.0, 1.0) THEN 'inf'::DOUBLE
           ELSE -label * ln(score) - (1 - label) * ln(1 - score) END) AS cross_entropy
FROM model_scores
WHERE model <> 'svm' AND label IN (0.0, 1.0) AND score IS NOT NULL AND (isfinite(score) OR isinf(score))
GROUP BY model
"""

FOLD_COUNTS_SQL = """
SELECT model, fold, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE CAST(TRUNC(label) AS BIGINT) = 1)::BIGINT AS n_pos
FROM model_scores GROUP BY model, fold
"""

CALIBRATION_SQL = """
WITH bins AS (
    SELECT model,
           CAST(len(list_filter([0.1::DOUBLE, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda b: score >= b)) AS INT) AS bin,
           count(*)::BIGINT AS n, avg(score) AS mean_score,
           avg(CASE WHEN CAST(TRUNC(label) AS BIGINT) = 1 THEN 1.0 ELSE 0.0 END) AS positive_share
    FROM model_scores
    WHERE model <> 'svm' AND fold IS NOT NULL AND label IS NOT NULL AND NOT isnan(score) AND score BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT *, mean_score - positive_share AS gap,
       sum(abs(mean_score - positive_share) * n) OVER (PARTITION BY model) / sum(n) OVER (PARTITION BY model)
           AS calibration_error
FROM bins
"""

POOLED_FOLD_AUC_SQL = RANK_AUC_SQL.replace(
    "WHERE label IS NOT NULL", "WHERE fold IS NOT NULL AND label IS NOT NULL"
).replace(
    "SELECT model, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,",
    "SELECT model, (n_pos + n_neg)::BIGINT AS n_oof,",
).replace("END AS u", "END AS pooled_u")

REFERENCE_SQL = {
    "model_score_row_index": SCORE_ROW_INDEX_SQL,
    "model_score_midranks": SCORE_MIDRANKS_SQL,
    "model_rank_auc": RANK_AUC_SQL,
    "model_roc_curve": ROC_CURVE_SQL,
    "model_roc_curve_exact": ROC_CURVE_EXACT_SQL,
    "model_roc_auc": ROC_AUC_SQL,
    "model_confusion_counts": CONFUSION_COUNTS_SQL,
    "model_classification_metrics": CLASSIFICATION_METRICS_SQL,
    "model_cross_entropy": CROSS_ENTROPY_SQL,
    "model_fold_counts": FOLD_COUNTS_SQL,
    "model_calibration_report": CALIBRATION_SQL,
    "model_pooled_fold_auc": POOLED_FOLD_AUC_SQL,
}
