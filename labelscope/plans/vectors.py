"""Jobs over labelled vectors stored as LibSVM text lines (``vector_lines``).

Three datasets share the table: ``gauss2`` (two Gaussian features),
``counts5`` (five count-like features, zeros omitted) and ``sparse300``
(300 binary features). Lines are decoded once into dense labelled vectors;
the jobs screen features, summarise classes, split and fold the rows, and
fit and score linear, quadratic, Gaussian and neural-network classifiers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.operators.metrics import logistic_loss
from labelscope.operators.models import (
    dot,
    fit_logistic,
    fit_mlp,
    fit_svm_sgd,
    gaussian_classes,
    literal_vector,
    mahalanobis,
    predict_mlp,
    sigmoid,
)
from labelscope.operators.ranks import rank_auc, sparse_rank_auc, truncated_is_one
from labelscope.operators.stats import (
    center,
    class_covariance,
    class_means,
    class_priors,
    column_stats,
    nonzero_entries,
    standardize,
)
from labelscope.operators.validation import assign_folds, keyed_split
from labelscope.session import output_dir
from labelscope.sources.libsvm import dense_text_line, parse_lines, width_expr
from labelscope.sources.sinks import write_lines, write_table
from labelscope.sources.tables import read_table

# Feature count of each labelled-vector dataset.
WIDTHS = {"gauss2": 2, "counts5": 5, "sparse300": 300}
DENSE_DATASETS = ("gauss2", "counts5")
RELEVANCE_BAND = (0.05, 0.95)
FOLDS = 10
SPLIT_SEED = 1


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "vector_lines")
    return parse_lines(lines, "line", width_expr(F.col("dataset"), WIDTHS))


def labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as ``line_id, dataset, label, features``, repeats kept."""
    return _decoded(spark, data_dir).filter("valid").select(
        "line_id", "dataset", "label", "features"
    )


def with_class(df: DataFrame) -> DataFrame:
    """Add ``class``: 1 when the label truncated toward zero is 1, else 0."""
    return df.withColumn("class", truncated_is_one("label").cast("int"))


def vector_libsvm_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode every dataset's LibSVM lines; malformed lines go to quarantine.

    The quarantine (``line_id, dataset, line``) is written to
    ``<out_dir>/quarantine`` so bad input is kept for inspection rather than
    silently dropped.
    """
    decoded = _decoded(spark, data_dir)
    out = output_dir(spark, "vector_libsvm_read", out_dir)
    write_table(decoded.filter(~F.col("valid")).select("line_id", "dataset", "line"), f"{out}/quarantine")
    return decoded.filter("valid").select("line_id", "dataset", "label", "features")


def vector_feature_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vector position with the row's label, zeros included."""
    rows = labelled_vectors(spark, data_dir)
    return rows.select(
        "line_id", "dataset", "label", F.posexplode("features").alias("feature", "value")
    ).select("line_id", "dataset", F.col("feature").cast("int").alias("feature"), "value", "label")


def vector_class_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag each vector positive (label 1 after truncation) or negative.

    Positives and negatives are also written as two tables under
    ``<out_dir>/positive`` and ``<out_dir>/negative``.
    """
    rows = labelled_vectors(spark, data_dir).withColumn(
        "side", F.when(truncated_is_one("label"), "positive").otherwise("negative")
    )
    out = output_dir(spark, "vector_class_split", out_dir)
    for side in ("positive", "negative"):
        write_table(rows.filter(F.col("side") == side).drop("side"), f"{out}/{side}")
    return rows.select("line_id", "dataset", "side")


def feature_screening(rows: DataFrame) -> DataFrame:
    """U of every position of every dataset, zeros derived from class sizes."""
    rows = rows.withColumn("positive", truncated_is_one("label"))
    sizes = rows.groupBy("dataset").agg(
        F.count_if("positive").cast("long").alias("n_pos"),
        F.count_if(~F.col("positive")).cast("long").alias("n_neg"),
        F.max(F.size("features")).alias("d"),
    )
    totals = sizes.select(
        "dataset", "n_pos", "n_neg", F.explode(F.sequence(F.lit(0), F.col("d") - 1)).alias("feature")
    )
    entries = nonzero_entries(rows, ["dataset", "positive"])
    return sparse_rank_auc(entries, totals, ["dataset"]).withColumn(
        "feature", F.col("feature").cast("int")
    )


def vector_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilcoxon-Mann-Whitney U of each feature of each dataset, with relevance."""
    low, high = RELEVANCE_BAND
    u = feature_screening(labelled_vectors(spark, data_dir))
    return u.withColumn("relevant", (F.col("u") < low) | (F.col("u") > high))


def vector_feature_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` features of each dataset by strength max(u, 1 - u)."""
    u = vector_feature_screening(spark, data_dir).filter(F.col("u").isNotNull())
    strength = F.greatest(F.col("u"), 1.0 - F.col("u"))
    order = Window.partitionBy("dataset").orderBy(F.col("strength").desc(), F.col("feature"))
    return (
        u.withColumn("strength", strength)
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("dataset", "rank", "feature", "u", "strength")
    )


def vector_relevance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest feature U per dataset."""
    u = vector_feature_screening(spark, data_dir).filter(F.col("u").isNotNull())
    return u.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_features"), F.min("u").alias("u_min"), F.max("u").alias("u_max")
    )


def vector_relevant_features(
    spark: SparkSession, data_dir: str, low: float = 0.05, high: float = 0.95
) -> DataFrame:
    """Features whose U lies strictly outside [low, high]."""
    u = vector_feature_screening(spark, data_dir)
    return u.filter((F.col("u") < low) | (F.col("u") > high)).select("dataset", "feature", "u")


def vector_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample variance, min and max of every position per dataset."""
    return column_stats(labelled_vectors(spark, data_dir), ["dataset"])


def vector_class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and share of each class per dataset."""
    rows = with_class(labelled_vectors(spark, data_dir))
    return class_priors(rows, ["dataset"], "class")


def vector_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every position per dataset and class."""
    rows = with_class(labelled_vectors(spark, data_dir))
    return class_means(rows, ["dataset", "class"]).select("dataset", "class", "feature", "mean")


def vector_class_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class covariance divided by the dataset's total rows (quadratic scorer)."""
    rows = with_class(labelled_vectors(spark, data_dir))
    return class_covariance(rows, ["dataset"], "class", divisor="total")


def vector_class_covariance_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class covariance divided by the class's own rows (Gaussian posterior)."""
    rows = with_class(labelled_vectors(spark, data_dir))
    return class_covariance(rows, ["dataset"], "class", divisor="class")


def vector_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise every position by its dataset mean and sample sd."""
    rows = labelled_vectors(spark, data_dir)
    return standardize(rows, ["dataset"]).select("line_id", "dataset", "label", "features")


def vector_center_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each vector's class mean within its dataset."""
    rows = with_class(labelled_vectors(spark, data_dir))
    return center(rows, ["dataset", "class"]).select("line_id", "dataset", "class", "features")


def split_sides(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return df.withColumn("side", keyed_split("line_id", (0.5, 0.5), seed))


def vector_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 50/50 split keyed on line_id, identical on any cluster layout."""
    return split_sides(labelled_vectors(spark, data_dir)).select("line_id", "dataset", "side")


def folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_folds(labelled_vectors(spark, data_dir), "line_id", FOLDS, by=["dataset"])


def vector_fold_assign(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fold = position in line order mod 10 per dataset; fold sizes are reported.

    The report (``dataset, fold, n``) is written to ``<out_dir>/fold_sizes``.
    """
    rows = folded(spark, data_dir).select("line_id", "dataset", "fold")
    out = output_dir(spark, "vector_fold_assign", out_dir)
    write_table(rows.groupBy("dataset", "fold").agg(F.count(F.lit(1)).alias("n")), f"{out}/fold_sizes")
    return rows


def _binary_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_vectors(spark, data_dir).filter(
        F.col("dataset").isin(*DENSE_DATASETS) & F.col("label").isin(0.0, 1.0)
    )


_PAD = max(WIDTHS[d] for d in DENSE_DATASETS)


def _padded(df: DataFrame) -> DataFrame:
    """Zero-pad the dense datasets to one width so they fit in one pass.

    A zero feature adds nothing to the margin, gradient or Hessian except a
    zero row and column, which the fit leaves at weight 0.
    """
    return df.withColumn(
        "features", F.concat("features", F.array_repeat(F.lit(0.0), _PAD - F.size("features")))
    )


def vector_out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vector with a logistic model fitted without its fold.

    All 20 (dataset, held-out fold) models are fitted together: every row
    is expanded to the nine models that train on it, and each Newton step is
    one aggregation for all of them.
    """
    # Folds are positions among all rows of a dataset, as fold assignment
    # defines them; only rows with a 0/1 label are then fitted and scored.
    dense_rows = labelled_vectors(spark, data_dir).filter(F.col("dataset").isin(*DENSE_DATASETS))
    rows = assign_folds(dense_rows, "line_id", FOLDS, by=["dataset"]).filter(
        F.col("label").isin(0.0, 1.0)
    ).persist()
    # Each row trains the nine models of its dataset that hold out another fold.
    models = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda m: m != F.col("fold")),
        lambda m: F.concat_ws("/", F.col("dataset"), m.cast("string")),
    )
    fits = fit_logistic(_padded(rows.withColumn("_models", models)), _PAD, members="_models")
    weights = {(k[0].split("/")[0], int(k[0].split("/")[1])): w for k, w in fits.items()}
    wcol = None
    for (dataset, fold), w in weights.items():
        cond = (F.col("dataset") == dataset) & (F.col("fold") == fold)
        lit = literal_vector(w[: WIDTHS[dataset]])
        wcol = F.when(cond, lit) if wcol is None else wcol.when(cond, lit)
    return rows.select(
        "line_id", "dataset", "fold", "label", sigmoid(dot(F.col("features"), wcol)).alias("p")
    )


def vector_crossvalidated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One U per dataset over all pooled out-of-fold scores."""
    scores = vector_out_of_fold_scores(spark, data_dir).withColumn(
        "positive", F.col("label") == 1.0
    )
    u = rank_auc(scores, "p", "positive", by=["dataset"])
    return u.select("dataset", (F.col("n_pos") + F.col("n_neg")).alias("n"), F.col("u").alias("cv_u"))


def vector_roc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the out-of-fold scores within each fold, next to the pooled one.

    Folds are small, so their areas scatter around the pooled value; a fold that
    lacks a class has none.
    """
    scores = vector_out_of_fold_scores(spark, data_dir).withColumn("positive", F.col("label") == 1.0)
    folds = rank_auc(scores, "p", "positive", by=["dataset", "fold"])
    pooled = rank_auc(scores, "p", "positive", by=["dataset"]).select("dataset", F.col("u").alias("pooled_auc"))
    return folds.join(F.broadcast(pooled), "dataset").select(
        "dataset", "fold", (F.col("n_pos") + F.col("n_neg")).alias("n"), "n_pos", F.col("u").alias("auc"), "pooled_auc"
    )


def vector_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood logistic weights (no intercept) per dense dataset."""
    rows = _padded(_binary_dense(spark, data_dir))
    fits = fit_logistic(rows, _PAD, by=["dataset"])
    out = [
        (dataset, i, float(w[i])) for (dataset,), w in fits.items() for i in range(WIDTHS[dataset])
    ]
    return spark.createDataFrame(out, "dataset string, feature int, weight double")


def vector_svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM weights from 100 full-batch subgradient steps per dense dataset."""
    rows = _padded(_binary_dense(spark, data_dir))
    fits = fit_svm_sgd(rows, _PAD, by=["dataset"])
    out = [
        (dataset, i, float(w[i]), steps)
        for (dataset,), (w, steps) in fits.items()
        for i in range(WIDTHS[dataset])
    ]
    return spark.createDataFrame(out, "dataset string, feature int, weight double, iterations int")


def _gauss(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_vectors(spark, data_dir).filter(F.col("dataset") == "gauss2")


def vector_linear_predict(
    spark: SparkSession, data_dir: str, weights: tuple[float, float] = (1.0, -0.5)
) -> DataFrame:
    """Score gauss2 vectors with fixed weights as a probability and a margin."""
    rows = _gauss(spark, data_dir)
    margin = dot(F.col("features"), literal_vector(weights))
    return rows.select("line_id", margin.alias("margin")).select(
        "line_id",
        "margin",
        sigmoid(F.col("margin")).alias("probability"),
        (sigmoid(F.col("margin")) > 0.5).cast("int").alias("logistic_class"),
        (F.col("margin") > 0).cast("int").alias("svm_class"),
    )


def vector_mlp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 2-14-2 network on the train side of gauss2 and predict the test side."""
    rows = split_sides(_gauss(spark, data_dir).filter(F.col("label").isin(0.0, 1.0)))
    model = fit_mlp(rows.filter(F.col("side") == "train"), [2, 14, 2])
    test = rows.filter(F.col("side") == "test")
    return predict_mlp(model, test).select("line_id", "label", "prediction")


def quadratic_score_column(classes: dict) -> F.Column:
    """(D0 - D1) / 2 with Dc the squared Mahalanobis distance to class c."""
    d0 = mahalanobis(F.col("features"), classes[(0,)]["mean"], classes[(0,)]["inv"])
    d1 = mahalanobis(F.col("features"), classes[(1,)]["mean"], classes[(1,)]["inv"])
    return (d0 - d1) / 2.0


def vector_quadratic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadratic discriminant score of each gauss2 vector (total-count covariances)."""
    rows = with_class(_gauss(spark, data_dir))
    classes = gaussian_classes(rows, "class", divisor="total")
    return rows.select("line_id", "label", quadratic_score_column(classes).alias("score"))


def _log_odds(classes: dict) -> F.Column:
    half_logdet = (classes[(0,)]["logdet"] - classes[(1,)]["logdet"]) / 2.0
    return quadratic_score_column(classes) + F.lit(half_logdet)


def vector_gaussian_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian class-1 posterior with equal and observed priors, and the side."""
    rows = with_class(_gauss(spark, data_dir).filter(F.col("label").isin(0.0, 1.0)))
    classes = gaussian_classes(rows, "class", divisor="class")
    prior = math.log(classes[(1,)]["n"] / classes[(0,)]["n"])
    return rows.select("line_id", "label", _log_odds(classes).alias("log_odds")).select(
        "line_id",
        "label",
        "log_odds",
        sigmoid(F.col("log_odds")).alias("posterior_equal"),
        sigmoid(F.col("log_odds") + F.lit(prior)).alias("posterior_observed"),
        (F.col("log_odds") > 0).cast("int").alias("side"),
    )


def gaussian_models_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row class-Gaussian posteriors next to a fitted logistic probability."""
    rows = with_class(_gauss(spark, data_dir).filter(F.col("label").isin(0.0, 1.0)))
    classes = gaussian_classes(rows, "class", divisor="class")
    w = fit_logistic(rows, 2, intercept=True)[()]
    p_log = sigmoid(dot(F.col("features"), literal_vector(w[:2])) + F.lit(float(w[2])))
    return rows.select(
        "line_id", "label", _log_odds(classes).alias("_l"), p_log.alias("p_logistic")
    ).select(
        "line_id",
        "label",
        sigmoid(F.col("_l")).alias("p1_gauss"),
        (1.0 - sigmoid(F.col("_l"))).alias("p0_gauss"),
        "p_logistic",
    )


GRID = 30
GRID_RANGE = (-10.0, 10.0)


def logistic_loss_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total logistic cross-entropy of gauss2 over a 30 x 30 weight grid.

    Each row evaluates all 900 grid losses in one array expression and the
    arrays are summed by grid position with map-side partial aggregation,
    so only 900 partial sums per task are shuffled.
    """
    lo, hi = GRID_RANGE
    rows = _gauss(spark, data_dir).filter(F.col("label").isin(0.0, 1.0))
    x1, x2, y = F.col("features")[0], F.col("features")[1], F.col("label")

    def w(idx):
        return F.lit(lo) + F.lit(hi - lo) * idx / F.lit(GRID - 1)

    losses = F.transform(
        F.sequence(F.lit(0), F.lit(GRID * GRID - 1)),
        lambda g: logistic_loss(w(F.floor(g / GRID)) * x1 + w(F.pmod(g, F.lit(GRID))) * x2, y),
    )
    summed = rows.select(F.posexplode(losses).alias("g", "loss")).groupBy("g").agg(
        F.sum("loss").alias("loss")
    )
    i = F.floor(F.col("g") / GRID).cast("int")
    j = F.pmod(F.col("g"), F.lit(GRID)).cast("int")
    return summed.select(
        i.alias("i"), j.alias("j"), w(i).alias("w1"), w(j).alias("w2"), "loss"
    )


def dense_text_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sparse300 vectors as dense text lines: label, three spaces, values.

    The lines are written as text to ``<out_dir>/lines`` and returned.
    """
    rows = labelled_vectors(spark, data_dir).filter(F.col("dataset") == "sparse300")
    lines = rows.select(dense_text_line(F.col("label"), F.col("features")).alias("line"))
    out = output_dir(spark, "dense_text_export", out_dir)
    write_lines(lines, f"{out}/lines")
    return lines


# Reference SQL (DuckDB) for the deterministic jobs above.

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

DECODED_VECTORS_SQL = rf"""
WITH t AS (
  SELECT line_id, dataset, line,
         string_split_regex(trim(line, ' '), ' +') AS toks,
         CASE dataset WHEN 'gauss2' THEN 2 WHEN 'counts5' THEN 5 WHEN 'sparse300' THEN 300 END AS d
  FROM vector_lines
),
p AS (
  SELECT *, toks[2:] AS pairs,
         list_transform(toks[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
         list_transform(toks[2:], lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
  FROM t
)
SELECT line_id, dataset, CAST(toks[1] AS DOUBLE) AS label,
       list_transform(range(1, d + 1), lambda k: coalesce(vals[list_position(idx, k)], 0.0)) AS features
FROM p
WHERE d IS NOT NULL
  AND regexp_full_match(toks[1], '{_NUM}')
  AND coalesce(list_bool_and(list_transform(pairs, lambda x: regexp_full_match(x, '[0-9]+:{_NUM}'))), true)
  AND coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i BETWEEN 1 AND d)), true)
  AND idx = list_sort(list_distinct(idx))
"""

_V = f"({DECODED_VECTORS_SQL})"
_CLASSED = f"(SELECT *, (CAST(TRUNC(label) AS BIGINT) = 1)::INT AS class FROM {_V})"
_LONG = f"""(
  SELECT line_id, dataset, label, class, (f - 1)::INT AS feature, features[f] AS value
  FROM {_CLASSED}, LATERAL (SELECT unnest(range(1, len(features) + 1)) AS f)
)"""

FEATURE_UNPIVOT_SQL = f"SELECT line_id, dataset, feature, value, label FROM {_LONG}"

CLASS_SPLIT_SQL = f"""
SELECT line_id, dataset, CASE WHEN class = 1 THEN 'positive' ELSE 'negative' END AS side
FROM {_CLASSED}
"""

FEATURE_SCREENING_SQL = f"""
WITH r AS (
  SELECT dataset, feature, class = 1 AS pos,
         rank() OVER (PARTITION BY dataset, feature ORDER BY value)
         + (count(*) OVER (PARTITION BY dataset, feature, value) - 1) / 2.0 AS midrank
  FROM {_LONG}
),
s AS (
  SELECT dataset, feature, count(*) FILTER (WHERE pos) AS n_pos,
         count(*) FILTER (WHERE NOT pos) AS n_neg,
         sum(CASE WHEN pos THEN midrank ELSE 0 END) AS rs
  FROM r GROUP BY dataset, feature
)
SELECT dataset, feature, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos::DOUBLE * n_neg) END AS u,
       CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos::DOUBLE * n_neg) NOT BETWEEN 0.05 AND 0.95 END
         AS relevant
FROM s
"""

FEATURE_RANKING_SQL = f"""
SELECT dataset, rank::INT AS rank, feature, u, strength FROM (
  SELECT dataset, feature, u, greatest(u, 1 - u) AS strength,
         row_number() OVER (PARTITION BY dataset ORDER BY greatest(u, 1 - u) DESC, feature) AS rank
  FROM ({FEATURE_SCREENING_SQL}) WHERE u IS NOT NULL
) WHERE rank <= 10
"""

RELEVANCE_RANGE_SQL = f"""
SELECT dataset, count(*)::BIGINT AS n_features, min(u) AS u_min, max(u) AS u_max
FROM ({FEATURE_SCREENING_SQL}) WHERE u IS NOT NULL GROUP BY dataset
"""

RELEVANT_FEATURES_SQL = f"""
SELECT dataset, feature, u FROM ({FEATURE_SCREENING_SQL}) WHERE u < 0.05 OR u > 0.95
"""

COLUMN_STATS_SQL = f"""
SELECT dataset, feature, count(*)::BIGINT AS n, avg(value) AS mean, var_samp(value) AS variance,
       min(value) AS min, max(value) AS max
FROM {_LONG} GROUP BY dataset, feature
"""

CLASS_PRIORS_SQL = f"""
SELECT dataset, class, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM {_CLASSED} GROUP BY dataset, class
"""

CLASS_MEANS_SQL = f"""
SELECT dataset, class, feature, avg(value) AS mean FROM {_LONG} GROUP BY dataset, class, feature
"""


LINEAR_PREDICT_SQL = f"""
SELECT line_id, margin, 1 / (1 + exp(-margin)) AS probability,
       (1 / (1 + exp(-margin)) > 0.5)::INT AS logistic_class, (margin > 0)::INT AS svm_class
FROM (SELECT line_id, features[1] * 1.0 + features[2] * -0.5 AS margin
      FROM {_V} WHERE dataset = 'gauss2')
"""

LOSS_GRID_SQL = f"""
WITH g AS (
  SELECT i::INT AS i, j::INT AS j, -10 + 20 * i / 29.0 AS w1, -10 + 20 * j / 29.0 AS w2
  FROM range(30) a(i), range(30) b(j)
),
r AS (SELECT features[1] AS x1, features[2] AS x2, label AS y FROM {_V}
      WHERE dataset = 'gauss2' AND label IN (0.0, 1.0))
SELECT i, j, w1, w2,
       sum(greatest(w1 * x1 + w2 * x2, 0) - y * (w1 * x1 + w2 * x2)
           + ln(1 + exp(-abs(w1 * x1 + w2 * x2)))) AS loss
FROM g, r GROUP BY i, j, w1, w2
"""

FOLD_ASSIGN_SQL = f"""
SELECT line_id, dataset,
       ((row_number() OVER (PARTITION BY dataset ORDER BY line_id) - 1) % 10)::INT AS fold
FROM {_V}
"""


def _mix_sql(x: str) -> str:
    y = f"((({x}) * 1103515245 + 12345) % 2147483648)"
    return f"xor({y}, {y} >> 16)"


TRAIN_TEST_SPLIT_SQL = f"""
SELECT line_id, dataset,
       CASE WHEN ({_mix_sql(_mix_sql(_mix_sql("xor(((line_id % 2147483648) + 2147483648) % 2147483648, 1)")))})
                 / 2147483648.0 < 0.5 THEN 'train' ELSE 'test' END AS side
FROM {_V}
"""

REFERENCE_SQL = {
    "vector_libsvm_read": DECODED_VECTORS_SQL,
    "vector_feature_unpivot": FEATURE_UNPIVOT_SQL,
    "vector_class_split": CLASS_SPLIT_SQL,
    "vector_feature_screening": FEATURE_SCREENING_SQL,
    "vector_feature_ranking": FEATURE_RANKING_SQL,
    "vector_relevance_range": RELEVANCE_RANGE_SQL,
    "vector_relevant_features": RELEVANT_FEATURES_SQL,
    "vector_column_stats": COLUMN_STATS_SQL,
    "vector_class_priors": CLASS_PRIORS_SQL,
    "vector_class_means": CLASS_MEANS_SQL,
    "vector_linear_predict": LINEAR_PREDICT_SQL,
    "logistic_loss_grid": LOSS_GRID_SQL,
    "vector_fold_assign": FOLD_ASSIGN_SQL,
    "vector_train_test_split": TRAIN_TEST_SPLIT_SQL,
}
