"""Models of which posts get closed, judged on posts that they have not seen."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.operators.logistic import fit_one_vs_rest
from labelscope.operators.metrics import confusion_counts, precision_expr, weighted_f1_expr
from labelscope.operators.models import dot, fit_mlp, fit_svm_sgd, gaussian_classes, literal_vector, mahalanobis, sigmoid
from labelscope.operators.roc import roc_auc
from labelscope.operators.validation import keyed_split
from labelscope.plans.posts import LEAKFREE_FEATURES, MLP_LAYERS, MLP_SEED, NUMERIC_FEATURES, features_of, leakfree_rows
from labelscope.session import output_dir
from labelscope.sources.sinks import write_table

CUTOFF = "2014-01-01 00:00:00"


def closing_forecast(rows: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Chance of closing for each post created at or after ``cutoff`` (UTC), learned from earlier posts alone.

    ``rows`` are leak-free post features with ``created_ts`` and ``closed_ts``.
    A training post closed at the cutoff or later was still open then and
    counts as open. It is an error if no single set of weights is best.
    """
    at = F.to_timestamp(F.lit(f"{cutoff}+00:00"))
    vectors = rows.select(
        "post_id", "label", (F.col("created_ts") < at).alias("earlier"),
        F.when(F.col("closed_ts") >= at, 0).otherwise(F.col("label")).alias("known_label"),
        F.array(*[F.col(c).cast("double") for c in LEAKFREE_FEATURES]).alias("features"),
    ).persist()
    weights = fit_one_vs_rest(vectors.filter("earlier"), [1], label="known_label", unique=True)[1]
    p = sigmoid(dot(F.col("features"), literal_vector(weights)))
    return vectors.filter("NOT earlier").select("post_id", "label", p.alias("p"))


def posts_closing_forecast(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """How likely each later post is to be closed, as far as could be known at the cutoff."""
    return closing_forecast(leakfree_rows(spark, data_dir), cutoff)


def standardized(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """``features`` of ``rows`` with the means and deviations of ``fit``; features constant there become 0."""
    width = len(NUMERIC_FEATURES)
    found = fit.agg(*[f(F.col("features")[i]) for i in range(width) for f in (F.avg, F.stddev_samp)]).first()
    scaled = [
        (F.col("features")[i] - F.lit(mean)) / F.lit(spread) if spread else F.lit(0.0)
        for i, (mean, spread) in enumerate(zip(found[::2], found[1::2]))
    ]
    return rows.withColumn("features", F.array(*scaled))


def held_out_scores(rows: DataFrame) -> DataFrame:
    """Scores of the rows on side ``test`` by four kinds of model fitted to side ``train``.

    ``rows`` has ``post_id``, ``label`` (0 or 1), ``features`` and ``side``.
    Returns ``model``, ``post_id``, ``label``, ``score`` and ``predicted``: class 1
    needs a probability above 0.5 (logistic, mlp), a margin or score above 0
    (svm, quadratic).
    """
    train, test = rows.filter("side = 'train'"), rows.filter("side = 'test'")
    features = F.col("features")

    logistic = fit_one_vs_rest(train, [1])[1]
    svm, _ = fit_svm_sgd(train, len(NUMERIC_FEATURES))[()]
    classes = gaussian_classes(train.withColumn("class", F.col("label").cast("int")), "class", divisor="total")
    apart = [mahalanobis(features, classes[(c,)]["mean"], classes[(c,)]["inv"]) for c in (0, 1)]
    network = fit_mlp(standardized(train, train), MLP_LAYERS, seed=MLP_SEED)
    scaled = standardized(test, train).withColumn("_v", array_to_vector("features"))
    by_network = network.setFeaturesCol("_v").transform(scaled)

    scores = [
        ("logistic", test, sigmoid(dot(features, literal_vector(logistic))), 0.5),
        ("svm", test, dot(features, literal_vector(svm)), 0.0),
        ("mlp", by_network, vector_to_array("probability")[1], 0.5),
        ("quadratic", test, (apart[0] - apart[1]) / 2.0, 0.0),
    ]
    parts = [
        scored.select(F.lit(name).alias("model"), "post_id", "label", score.alias("score")).withColumn("predicted", F.col("score") > edge)
        for name, scored, score, edge in scores
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def posts_models_compare(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four post models, all trained on one half of the posts and measured on the other.

    Posts are split by their id. Every model's test scores are written to
    ``<out_dir>/scores``, and the report is taken from there.
    """
    rows = features_of(spark, data_dir).select(
        "post_id", F.col("label").cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES]).alias("features"),
        keyed_split("post_id", (0.5, 0.5), 1).alias("side"),
    ).persist()
    out = output_dir(spark, "posts_models_compare", out_dir)
    write_table(held_out_scores(rows), f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores").withColumn("positive", F.col("label") == 1.0)
    counts = confusion_counts(scores, "predicted", "positive", ["model"])
    areas = roc_auc(scores, "score", "positive", ["model"])
    return counts.join(areas, "model", "left").select(
        "model", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_test"), "tp", "fp", "fn", "tn",
        precision_expr().alias("precision"), weighted_f1_expr().alias("weighted_f1"), "auc",
    )
