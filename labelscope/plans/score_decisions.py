"""What stored held-out scores are good for: probabilities, decisions, comparisons.

All jobs read ``model_scores`` and use the rows that were scored in a held-out
fold and have a label and a score. A row is positive if its label, truncated
toward zero, is 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.operators.isotonic import out_of_fold_probability
from labelscope.operators.prefix import running_totals
from labelscope.plans.model_scores import evaluable, scores

#: A probability this close to the cost of a false alarm counts as equal to it.
COST_TOLERANCE = 1e-9
#: Standard errors below this say that two models rank the examples alike.
LEAST_ERROR = 1e-12


def held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluable(scores(spark, data_dir).filter("fold IS NOT NULL")).select(
        "score_id", "model", F.col("fold").cast("int").alias("fold"), "example_id", F.col("score").cast("double").alias("score"), "positive"
    )


def model_scores_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out scores, margins included, as probabilities learned from the other folds."""
    return out_of_fold_probability(held_out_scores(spark, data_dir)).select("score_id", "model", "fold", "probability")


def decision_costs(rows: DataFrame) -> DataFrame:
    """Cost of acting on ``probability`` against always or never acting, per model.

    A false alarm costs c = tenths / 10 and a missed positive 1 - c. Acting is
    worth it where the probability exceeds c.
    """
    cost = F.col("tenths") / 10
    acts = F.col("probability") - cost > COST_TOLERANCE
    tenths = F.explode(F.array(*[F.lit(t) for t in range(1, 10)])).alias("tenths")
    counts = rows.filter("probability IS NOT NULL").select("model", "probability", "positive", tenths).groupBy("model", "tenths").agg(
        F.count_if(acts & F.col("positive")).alias("tp"),
        F.count_if(acts & ~F.col("positive")).alias("fp"),
        F.count_if(~acts & F.col("positive")).alias("fn"),
        F.count_if(~acts & ~F.col("positive")).alias("tn"),
    )
    n = F.expr("tp + fp + fn + tn")
    always, never = cost * F.expr("fp + tn") / n, (1 - cost) * F.expr("tp + fn") / n
    return (
        counts.withColumn("mean_cost", (cost * F.col("fp") + (1 - cost) * F.col("fn")) / n)
        .withColumn("fixed_cost", F.least(always, never))
        .withColumn("saving", F.col("fixed_cost") - F.col("mean_cost"))
    )


def model_decision_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether acting on a model's probabilities pays, for nine costs of a false alarm."""
    return decision_costs(out_of_fold_probability(held_out_scores(spark, data_dir)))


def auc_differences(rows: DataFrame) -> DataFrame:
    """Difference of ROC areas of every two models, with its standard error, on the examples both scored.

    An example's win share under a model is the share of examples of the other
    class that the model puts on the right side of it, ties counting half. The
    variance of its difference between two models gives the error, without
    comparing pairs of examples. A model's last row (by ``score_id``) for an
    example counts. Examples whose label differs between the models are left out.
    """
    last = rows.groupBy("model", "example_id").agg(F.max_by(F.struct("score", "positive"), "score_id").alias("last"))
    last = last.select("model", "example_id", "last.*")
    first, second = (last.select(F.col("model").alias(f"model_{s}"), "example_id", "positive", F.col("score").alias(f"score_{s}")) for s in "ab")
    both = first.join(second, ["example_id", "positive"]).filter("model_a < model_b")
    pair = ["model_a", "model_b"]
    sides = F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab"]))
    scored = both.select(*pair, "example_id", "positive", sides)

    value = [*pair, "side", "score"]
    counts = scored.groupBy(*value).agg(F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg"))
    below = running_totals(counts, "score", {"pos_below": "pos", "neg_below": "neg"}, by=[*pair, "side"])
    sizes = both.groupBy(*pair).agg(F.count_if("positive").alias("n_pos"), F.count_if(~F.col("positive")).alias("n_neg"))
    # One row per two models.
    placed = scored.join(below, value).join(F.broadcast(sizes), pair)
    share = F.when(F.col("positive"), F.expr("(neg_below + neg / 2) / nullif(n_neg, 0)")).otherwise(
        F.expr("(n_pos - pos_below - pos / 2) / nullif(n_pos, 0)")
    )
    examples = placed.withColumn("share", share).groupBy(*pair, "example_id", "positive").agg(
        *[F.max(F.when(F.col("side") == s, F.col("share"))).alias(s) for s in "ab"]
    ).withColumn("d", F.col("a") - F.col("b"))
    positive = F.col("positive")
    found = examples.groupBy(*pair).agg(
        F.count_if(positive).alias("n_pos"),
        F.count_if(~positive).alias("n_neg"),
        F.avg(F.when(positive, F.col("a"))).alias("auc_a"),
        F.avg(F.when(positive, F.col("b"))).alias("auc_b"),
        F.var_samp(F.when(positive, F.col("d"))).alias("v1"),
        F.var_samp(F.when(~positive, F.col("d"))).alias("v0"),
    )
    error = F.when((F.col("n_pos") > 1) & (F.col("n_neg") > 1), F.sqrt(F.expr("v1 / n_pos + v0 / n_neg")))
    return (
        found.withColumn("difference", F.col("auc_a") - F.col("auc_b"))
        .withColumn("se", error)
        .withColumn("z", F.when(F.col("se") >= LEAST_ERROR, F.col("difference") / F.col("se")))
        .select(*pair, "n_pos", "n_neg", "auc_a", "auc_b", "difference", "se", "z")
    )


def model_auc_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model's held-out ROC area exceeds another's by more than chance."""
    return auc_differences(held_out_scores(spark, data_dir))
