"""Jobs over exported Q&A posts: validation, features, screening and models.

A post is labelled closed unless its status is exactly ``open``. Its
features are the owner's account age at posting, reputation, undeleted
answer count, the owner's closed-post count and the body's raw length; five
tag slots carry its topics. The closed-post count over the owner's whole
history includes the post itself and later posts, so it leaks the label; a
leak-free variant counts only posts closed before the post was created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.functions.dates import days_between, parse_post_date
from labelscope.functions.text import code_point_length, raw_csv_length
from labelscope.operators.logistic import fit_one_vs_rest
from labelscope.operators.metrics import classification_metrics, confusion_counts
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
from labelscope.operators.prefix import running_totals, with_row_index
from labelscope.operators.ranks import rank_auc
from labelscope.operators.roc import roc_auc
from labelscope.operators.stats import standardize
from labelscope.operators.validation import keyed_split
from labelscope.session import output_dir, shared_dir
from labelscope.sources.keyed_table import applied_batches, commit, latest, upsert
from labelscope.sources.libsvm import libsvm_dense_line
from labelscope.sources.sinks import write_lines, write_table
from labelscope.sources.tables import read_table, with_row_key

TAG_COLUMNS = ["tag1", "tag2", "tag3", "tag4", "tag5"]
NUMERIC_FEATURES = ["owner_age_days", "reputation", "answer_count", "closed_count", "body_length"]
LEAKFREE_FEATURES = ["owner_age_days", "reputation", "answer_count", "prior_closed_count", "body_length"]
OPEN_STATUS = "open"
# Checks applied to every raw post, in the order they are reported.
CHECKS = [
    ("missing_post_id", "post_id IS NULL"),
    ("missing_owner_id", "owner_id IS NULL"),
    ("bad_created_at", "created_ts IS NULL"),
    ("bad_owner_created_at", "owner_created_ts IS NULL"),
    ("bad_closed_at", "closed_at IS NOT NULL AND closed_ts IS NULL"),
]


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def keyed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts with ``_row``, a stable identity of each row (repeats differ)."""
    return with_row_key(posts(spark, data_dir))


def closed_label(status: str = "status") -> F.Column:
    """1 unless the status is exactly 'open' (a null status counts as closed)."""
    return F.when(F.col(status).eqNullSafe(F.lit(OPEN_STATUS)), 0).otherwise(1).cast("int")


def with_parsed_dates(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("created_ts", parse_post_date("created_at"))
        .withColumn("owner_created_ts", parse_post_date("owner_created_at"))
        .withColumn("closed_ts", parse_post_date("closed_at"))
    )


def with_check_result(df: DataFrame) -> DataFrame:
    """Add ``reason``, the first failed check, and ``ok``."""
    reason = None
    for name, cond in CHECKS:
        reason = (
            F.when(F.expr(cond), F.lit(name))
            if reason is None
            else reason.when(F.expr(cond), F.lit(name))
        )
    return with_parsed_dates(df).withColumn("reason", reason).withColumn(
        "ok", F.col("reason").isNull()
    )


def kept_posts(df: DataFrame) -> DataFrame:
    """Rows passing every check, with parsed dates; repeats kept."""
    return with_check_result(df).filter("ok").drop("ok", "reason")


def owner_counts(kept: DataFrame) -> DataFrame:
    """Per owner: ``n_posts`` and ``closed_count`` (status not exactly 'open')."""
    return kept.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum(closed_label()).cast("long").alias("closed_count"),
    )


def base_features(kept: DataFrame) -> DataFrame:
    """Per-row features that need no other row."""
    row = ["_row"] if "_row" in kept.columns else []
    return kept.select(
        *row,
        "post_id",
        "owner_id",
        "created_ts",
        "closed_ts",
        days_between(F.col("created_ts"), F.col("owner_created_ts")).alias("owner_age_days"),
        F.coalesce("reputation", F.lit(0)).cast("int").alias("reputation"),
        F.coalesce("answer_count", F.lit(0)).cast("int").alias("answer_count"),
        raw_csv_length("body").alias("body_length"),
        *[F.when(F.col(t) != "", F.col(t)).alias(t) for t in TAG_COLUMNS],
        closed_label().alias("label"),
    )


FEATURE_COLUMNS = [
    "post_id", "owner_age_days", "reputation", "answer_count", "closed_count",
    "body_length", *TAG_COLUMNS, "label",
]


def feature_rows(kept: DataFrame) -> DataFrame:
    """The labelled feature table, with the owner's whole-history closed count.

    The count leaks the label on purpose (it includes the row itself and
    later posts); see :func:`prior_closed_counts` for the leak-free count.
    An author with very many posts is split over several tasks by Spark's
    adaptive join.
    """
    counts = owner_counts(kept)
    return base_features(kept).join(counts, "owner_id").withColumn(
        "closed_count", F.col("closed_count").cast("int")
    )


def features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, materialised once in the shared checkpoint folder.

    Screening and model jobs read it several times (per feature, per
    iteration); the checkpoint cuts the lineage so the raw posts are parsed,
    validated and joined to owner counts only once, and a lost executor
    recomputes from the stored table instead of the raw export.
    """
    shared_dir(spark)
    features = feature_rows(kept_posts(posts(spark, data_dir))).select(*FEATURE_COLUMNS)
    return features.checkpoint(eager=True)


def posts_malformed_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mark each raw post good or bad with the first failed check.

    Good rows and bad rows (with their reason) are written as two tables
    under ``<out_dir>/good`` and ``<out_dir>/bad``.
    """
    checked = with_check_result(posts(spark, data_dir))
    out = output_dir(spark, "posts_malformed_split", out_dir)
    raw_cols = posts(spark, data_dir).columns
    write_table(checked.filter("ok").select(*raw_cols), f"{out}/good")
    write_table(checked.filter("NOT ok").select(*raw_cols, "reason"), f"{out}/bad")
    return checked.select("post_id", "ok", "reason")


def post_dates_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three date columns parsed strictly to UTC timestamps."""
    return with_parsed_dates(posts(spark, data_dir)).select(
        "post_id", "created_ts", "owner_created_ts", "closed_ts"
    )


def post_body_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body replaced by its raw CSV length and decoded length; title blanked."""
    return posts(spark, data_dir).select(
        "post_id",
        F.lit("").alias("title"),
        raw_csv_length("body").alias("raw_length"),
        code_point_length("body").alias("decoded_length"),
    )


def post_owner_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner's account age at posting in signed fractional days."""
    df = with_parsed_dates(posts(spark, data_dir))
    return df.select(
        "post_id", days_between(F.col("created_ts"), F.col("owner_created_ts")).alias("owner_age_days")
    )


def post_status_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary closed label from the status text."""
    return posts(spark, data_dir).select("post_id", closed_label().alias("label"))


def posts_feature_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw posts and build the labelled feature table.

    Rejected rows are written with their reason to ``<out_dir>/rejects`` and
    the feature table to ``<out_dir>/features``.
    """
    checked = with_check_result(posts(spark, data_dir))
    out = output_dir(spark, "posts_feature_build", out_dir)
    raw_cols = posts(spark, data_dir).columns
    write_table(checked.filter("NOT ok").select(*raw_cols, "reason"), f"{out}/rejects")
    kept = checked.filter("ok").drop("ok", "reason")
    features = feature_rows(kept).select(*FEATURE_COLUMNS)
    write_table(features, f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def owner_closed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's post and closed-post counts over all kept rows."""
    return owner_counts(kept_posts(posts(spark, data_dir)))


def prior_closed_counts(kept: DataFrame) -> DataFrame:
    """Add ``prior_closed_count``: the owner's rows closed strictly before this row's creation.

    Close times and creation times of each owner are merged on one time
    axis; a running total of closes, taken over time ranges within each
    owner so that a heavy owner is spread over many tasks, gives for every
    creation time the closes strictly before it. The result joins back on
    (owner, creation time), a key that does not concentrate on one owner.
    """
    closes = (
        kept.filter(F.col("closed_ts").isNotNull())
        .groupBy("owner_id", F.col("closed_ts").alias("t"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    creations = kept.select("owner_id", F.col("created_ts").alias("t")).distinct().withColumn(
        "_c", F.lit(0).cast("long")
    )
    axis = closes.unionByName(creations).groupBy("owner_id", "t").agg(F.sum("_c").alias("_c"))
    before = running_totals(axis, "t", {"prior_closed_count": "_c"}, by=["owner_id"]).select(
        "owner_id", F.col("t").alias("created_ts"), F.col("prior_closed_count").cast("long")
    )
    return kept.join(before, ["owner_id", "created_ts"], "inner")


def owner_prior_closed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free closed count of each kept row's owner at its creation time."""
    kept = kept_posts(posts(spark, data_dir))
    return prior_closed_counts(kept).select("post_id", "owner_id", "prior_closed_count")


def tags_of(df: DataFrame) -> F.Column:
    """Non-null, non-empty tags of a row, in slot order (repeats kept)."""
    return F.filter(F.array(*TAG_COLUMNS), lambda t: t.isNotNull() & (t != ""))


def tag_vocabulary(kept: DataFrame) -> DataFrame:
    """Distinct tags in code-point order with 0-based ``tag_id``."""
    tags = kept.select(F.explode(tags_of(kept)).alias("tag")).distinct()
    return with_row_index(tags, "tag", name="tag_id").select(
        "tag", F.col("tag_id").cast("int").alias("tag_id")
    )


def post_tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct post tags of kept rows, code-point ordered, 0-based ids."""
    return tag_vocabulary(kept_posts(posts(spark, data_dir)))


def post_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag occurrences over tag slots (``n``) and over rows (``n_posts``)."""
    kept = kept_posts(posts(spark, data_dir))
    slots = kept.select(tags_of(kept).alias("tags"))
    return slots.select(
        "tags", F.explode(F.array_distinct("tags")).alias("tag")
    ).groupBy("tag").agg(
        F.sum(F.size(F.filter("tags", lambda t: t == F.col("tag")))).cast("long").alias("n"),
        F.count(F.lit(1)).alias("n_posts"),
    )


def tag_id_sets(kept: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per kept row (identified by ``_row``): its columns and sorted distinct tag ``indices``."""
    tags = kept.select("_row", F.explode(F.array_distinct(tags_of(kept))).alias("tag"))
    pairs = tags.join(vocabulary, "tag")
    ids = pairs.groupBy("_row").agg(F.array_sort(F.collect_list("tag_id")).alias("indices"))
    return kept.join(ids, "_row", "left").withColumn(
        "indices", F.coalesce("indices", F.array().cast("array<int>"))
    )


def post_tag_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept row's tags as sorted distinct tag ids plus the vocabulary width."""
    kept = kept_posts(keyed_posts(spark, data_dir))
    vocab = tag_vocabulary(kept)
    width = vocab.agg(F.count(F.lit(1)).cast("int").alias("width"))
    return _with_width(tag_id_sets(kept, vocab), width)


def _with_width(multi: DataFrame, width: DataFrame) -> DataFrame:
    """Attach the one-row vocabulary size to every row (a join on a constant key)."""
    keyed = multi.withColumn("_k", F.lit(0))
    return keyed.join(width.withColumn("_k", F.lit(0)), "_k").select("post_id", "width", "indices")


def vectors(features: DataFrame, columns=NUMERIC_FEATURES) -> DataFrame:
    """``label`` and ``features`` (doubles, in the given order) of feature rows."""
    return features.select(
        F.col("label").cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in columns]).alias("features"),
    )


def posts_libsvm_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Five numeric features and the label, also written as LibSVM text."""
    vec = vectors(features_of(spark, data_dir))
    out = output_dir(spark, "posts_libsvm_export", out_dir)
    write_lines(vec.select(libsvm_dense_line(F.col("label"), F.col("features")).alias("line")), f"{out}/libsvm")
    return vec


def balanced_sample(features: DataFrame, seed: int = 1) -> DataFrame:
    """All rows with label 1 and as many with label 0, drawn without replacement.

    Rows with label 0 are taken in the order of a keyed hash of their content
    and of their number among equal rows, so the draw depends on the rows and
    the seed only, and each copy of a row has a chance of its own.
    """
    closed = features.filter("label = 1")
    wanted = closed.count()
    content = F.to_json(F.struct(*features.columns))
    open_rows = features.filter("label = 0").groupBy(*features.columns).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    copies = open_rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_n")))
    draw = F.sha2(F.concat_ws(" ", F.lit(str(seed)), F.col("_copy").cast("string"), content), 256)
    placed = with_row_index(copies.withColumn("_draw", draw), "_draw", name="_place")
    return closed.unionByName(placed.filter(F.col("_place") < wanted).select(*features.columns))


def posts_balanced_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Balanced training rows for the post models, also written as LibSVM text."""
    sample = balanced_sample(features_of(spark, data_dir), seed)
    out = output_dir(spark, "posts_balanced_sample", out_dir)
    lines = vectors(sample).select(libsvm_dense_line(F.col("label"), F.col("features")).alias("line"))
    write_lines(lines, f"{out}/libsvm")
    return sample


def screen_features(rows: DataFrame, columns: list[str]) -> DataFrame:
    """U, strength and rank of named numeric columns against ``label``."""
    long = rows.select(
        (F.col("label") == 1).alias("positive"),
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                for c in columns
            ])
        ).alias("_f"),
    ).select("positive", "_f.feature", "_f.value")
    u = rank_auc(long, "value", "positive", by=["feature"])
    strength = F.greatest(F.col("u"), 1.0 - F.col("u"))
    order = Window.orderBy(F.col("strength").desc_nulls_last(), F.col("feature"))
    return (
        u.withColumn("strength", strength)
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .select("feature", "n_pos", "n_neg", "u", "strength", "rank")
    )


def posts_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five numeric post features by how well they separate closed posts."""
    return screen_features(features_of(spark, data_dir), NUMERIC_FEATURES)


def leakfree_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post features with the owner's posts closed before each post's creation.

    The base features feed three branches of the prior-count plan; they are
    materialised once instead of measuring every body three times.
    """
    shared_dir(spark)
    return prior_closed_counts(base_features(kept_posts(posts(spark, data_dir))).checkpoint(eager=True))


def posts_leakfree_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening with the closed count restricted to posts closed before creation."""
    return screen_features(leakfree_rows(spark, data_dir), LEAKFREE_FEATURES)


def _report_confusion(scored: DataFrame, predicted: F.Column) -> DataFrame:
    """Confusion counts of a hard prediction against label 1 as positive."""
    return confusion_counts(
        scored.select(predicted.alias("predicted"), (F.col("label") == 1.0).alias("actual")),
        "predicted",
        "actual",
    )


def _logistic_summary(vec: DataFrame, unique: bool = False) -> DataFrame:
    """One row: the weights of an unpenalised fit without intercept, counts at 0.5 and ROC area.

    With ``unique`` it is an error if no single set of weights is best.
    """
    vec = vec.persist()
    w = fit_one_vs_rest(vec, [1], unique=True)[1] if unique else fit_logistic(vec, len(NUMERIC_FEATURES))[()]
    scored = vec.withColumn("p", sigmoid(dot(F.col("features"), literal_vector(w))))
    counts = _report_confusion(scored, F.col("p") > 0.5)
    auc = roc_auc(scored.withColumn("positive", F.col("label") == 1.0), "p", "positive")
    report = counts.withColumn("_k", F.lit(0)).join(auc.withColumn("_k", F.lit(0)), "_k", "left")
    return report.select(
        *[F.lit(float(v)).alias(f"w{i + 1}") for i, v in enumerate(w)],
        "tp", "fp", "fn", "tn", "auc",
    )


def posts_logistic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic fit without intercept: weights, counts at 0.5, ROC area."""
    return _logistic_summary(vectors(features_of(spark, data_dir)))


def posts_leakfree_logistic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic report with only earlier closings counted, and how much area that costs.

    The owner's closed posts over the whole history include the post itself, so
    that count gives part of the label away; ``leak_gain`` is what the ROC area
    owes to it.
    """
    report = _logistic_summary(vectors(leakfree_rows(spark, data_dir), LEAKFREE_FEATURES), unique=True)
    whole = posts_logistic_report(spark, data_dir).select(F.col("auc").alias("auc_whole_history"))
    both = report.withColumn("_k", F.lit(0)).join(whole.withColumn("_k", F.lit(0)), "_k").drop("_k")
    return both.withColumn("leak_gain", F.col("auc_whole_history") - F.col("auc"))


def posts_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each two numeric features within each class.

    Null where a feature has a single value in the class. All pairs come from
    one aggregation.
    """
    pairs = [(a, b) for i, a in enumerate(NUMERIC_FEATURES) for b in NUMERIC_FEATURES[i + 1 :]]
    rows = features_of(spark, data_dir).select("label", *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES])
    varies = {c: F.min(c) < F.max(c) for c in NUMERIC_FEATURES}
    entries = [
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.when(varies[a] & varies[b], F.corr(a, b)).alias("r"))
        for a, b in pairs
    ]
    classes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.array(*entries).alias("pairs"))
    return classes.select(F.col("label").cast("int").alias("label"), "n", F.inline("pairs")).select(
        "label", "feature_a", "feature_b", "n", "r"
    )


def posts_svm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM by 100 full-batch subgradient steps, with margin and label summaries."""
    vec = vectors(features_of(spark, data_dir)).persist()
    w, _ = fit_svm_sgd(vec, len(NUMERIC_FEATURES))[()]
    scored = vec.withColumn("m", dot(F.col("features"), literal_vector(w)))
    counts = _report_confusion(scored, F.col("m") > 0)
    summary = scored.agg(
        F.avg("label").alias("label_mean"), F.min("label").alias("label_min"),
        F.max("label").alias("label_max"), F.avg("m").alias("margin_mean"),
        F.min("m").alias("margin_min"), F.max("m").alias("margin_max"),
    )
    auc = roc_auc(scored.withColumn("positive", F.col("label") == 1.0), "m", "positive")
    report = (
        counts.withColumn("_k", F.lit(0))
        .join(summary.withColumn("_k", F.lit(0)), "_k")
        .join(auc.withColumn("_k", F.lit(0)), "_k", "left")
    )
    return report.select(
        *[F.lit(float(v)).alias(f"w{i + 1}") for i, v in enumerate(w)],
        "tp", "fp", "fn", "tn", "label_mean", "label_min", "label_max",
        "margin_mean", "margin_min", "margin_max", "auc",
    )


MLP_LAYERS = [5, 14, 2]
MLP_SEED = 1


def posts_mlp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise, split 50/50 with seed 1, train a 5-14-2 network, score the held-out half."""
    feats = features_of(spark, data_dir)
    vec = feats.select(
        "post_id",
        F.col("label").cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES]).alias("features"),
        F.lit(0).alias("_all"),
    )
    scaled = standardize(vec, ["_all"]).withColumn("side", keyed_split("post_id", (0.5, 0.5), MLP_SEED))
    scaled = scaled.persist()
    model = fit_mlp(scaled.filter(F.col("side") == "train"), MLP_LAYERS, seed=MLP_SEED)
    test = predict_mlp(model, scaled.filter(F.col("side") == "test"))
    counts = confusion_counts(
        test.select((F.col("prediction") == 1).alias("p"), (F.col("label") == 1.0).alias("a")), "p", "a"
    )
    metrics = classification_metrics(counts).withColumn("_k", F.lit(0))
    sizes = scaled.agg(
        F.count_if(F.col("side") == "train").alias("n_train"),
        F.count_if(F.col("side") == "test").alias("n_test"),
    ).withColumn("_k", F.lit(0))
    return sizes.join(metrics, "_k").select("n_train", "n_test", "precision", "weighted_f1")


def posts_quadratic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadratic discriminant score of post vectors and its 20-bin ROC area."""
    vec = vectors(features_of(spark, data_dir)).withColumn(
        "class", (F.col("label") == 1.0).cast("int")
    ).persist()
    classes = gaussian_classes(vec, "class", divisor="total")
    d0 = mahalanobis(F.col("features"), classes[(0,)]["mean"], classes[(0,)]["inv"])
    d1 = mahalanobis(F.col("features"), classes[(1,)]["mean"], classes[(1,)]["inv"])
    scored = vec.withColumn("score", (d0 - d1) / 2.0).withColumn("positive", F.col("class") == 1)
    auc = roc_auc(scored, "score", "positive").withColumn("_k", F.lit(0))
    sizes = vec.agg(
        F.count_if(F.col("class") == 1).alias("n_pos"), F.count_if(F.col("class") == 0).alias("n_neg")
    ).withColumn("_k", F.lit(0))
    return sizes.join(auc, "_k", "left").select("n_pos", "n_neg", "auc")


TOPICS = 6
TOPIC_ITERATIONS = 20
TOPIC_SEED = 7


def fit_tag_topics(kept: DataFrame, vocabulary: DataFrame, k: int = TOPICS,
                   iterations: int = TOPIC_ITERATIONS, seed: int = TOPIC_SEED) -> DataFrame:
    """Fit latent Dirichlet allocation (EM) on tag sets; return ``tag, topic, weight``.

    Each row is a document whose words are its distinct tags. EM topic
    weights are unnormalised expected counts, so a tag's weights over all
    topics sum to the number of rows holding it. Only the vocabulary-sized
    topic matrix reaches the driver. The fit goes over its documents several
    times before the first iteration, so the encoded tag sets are kept until it ends.
    """
    from pyspark.ml.clustering import LDA
    from pyspark.ml.feature import CountVectorizerModel

    # The vocabulary is model-sized: its order fixes the topic-matrix rows.
    terms = [r.tag for r in vocabulary.orderBy("tag_id").collect()]
    encoder = CountVectorizerModel.from_vocabulary(
        terms, inputCol="_tags", outputCol="features", binary=True
    )
    docs = kept.select(F.array_distinct(tags_of(kept)).alias("_tags")).filter(F.size("_tags") > 0)
    corpus = encoder.transform(docs).select("features").persist()
    # Each iteration works through the steps since the last checkpoint again.
    model = LDA(k=k, maxIter=iterations, optimizer="em", seed=seed, checkpointInterval=2).fit(corpus)
    matrix = model.topicsMatrix().toArray()
    corpus.unpersist()
    spark = kept.sparkSession
    weights = spark.createDataFrame(
        [(i, t, float(matrix[i, t])) for i in range(matrix.shape[0]) for t in range(k)],
        "tag_id int, topic int, weight double",
    )
    return vocabulary.join(weights, "tag_id").select("tag", "topic", "weight")


def tag_topics_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-topic LDA over post tag sets; each tag's weight per topic.

    The tags of the checked posts are stored once, for the vocabulary and the fit.
    """
    shared_dir(spark)
    tags = kept_posts(posts(spark, data_dir)).select(*TAG_COLUMNS).checkpoint()
    return fit_tag_topics(tags, tag_vocabulary(tags))


def topic_scores(rows: DataFrame, weights: DataFrame, k: int = TOPICS) -> DataFrame:
    """Per row and topic, the sum of the topic weights of the row's distinct tags.

    ``rows`` needs ``_row`` and the tag columns; ``weights`` is
    ``tag, topic, weight``. Tagless rows score 0 on every topic. Returns
    ``_row`` and ``topics`` (k scores in topic order).

    A tag's weights are put side by side first, so a row is grouped from as many
    rows as it has tags, not from one for each tag and topic.
    """
    per_tag = weights.groupBy("tag").agg(
        *[F.sum(F.when(F.col("topic") == t, F.col("weight"))).alias(f"_w{t}") for t in range(k)]
    )
    tags = rows.select("_row", F.explode_outer(F.array_distinct(tags_of(rows))).alias("tag"))
    return tags.join(per_tag, "tag", "left").groupBy("_row").agg(
        F.array(*[F.coalesce(F.sum(f"_w{t}"), F.lit(0.0)) for t in range(k)]).alias("topics")
    )


def attach_topic_scores(features: DataFrame, weights: DataFrame, k: int = TOPICS) -> DataFrame:
    """11-feature vectors: the five numeric features, then k topic scores.

    ``features`` are feature rows carrying ``_row`` (see :func:`keyed_posts`).
    """
    scores = topic_scores(features, weights, k)
    return features.join(scores, "_row").select(
        "post_id",
        F.col("label").cast("double").alias("label"),
        F.concat(
            F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES]), F.col("topics")
        ).alias("features"),
    )


def posts_topic_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace tags by six fitted topic scores, giving 11-feature labelled vectors.

    The tag vocabulary and the tag-by-topic weights are written to
    ``<out_dir>/vocabulary`` and ``<out_dir>/topic_weights``. The raw posts are
    read once; vocabulary, fit and scores work on their stored features.
    """
    shared_dir(spark)
    base = base_features(kept_posts(keyed_posts(spark, data_dir))).checkpoint()
    vocab = tag_vocabulary(base)
    out = output_dir(spark, "posts_topic_vectors", out_dir)
    write_table(vocab, f"{out}/vocabulary")
    vocab = spark.read.parquet(f"{out}/vocabulary")
    weights = fit_tag_topics(base, vocab)
    write_table(weights, f"{out}/topic_weights")
    weights = spark.read.parquet(f"{out}/topic_weights")
    closed = base.groupBy("owner_id").agg(F.sum("label").cast("int").alias("closed_count"))
    return attach_topic_scores(base.join(closed, "owner_id").select("_row", *FEATURE_COLUMNS), weights)


def posts_latest_upsert(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Keyed table of posts where a later row for a post replaces the earlier one.

    Within one run rows count in table order, by file and row position; a later
    run's rows replace those of earlier runs. Each file is applied once, known
    by its path and time of change, so the same input again leaves the table
    unchanged while files added to a known folder are merged.
    """
    raw = posts(spark, data_dir)
    table = table or output_dir(spark, "posts_latest_upsert") + "/table"
    path, changed = F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
    rows = raw.select(
        "*",
        F.struct(path.alias("file"), F.col("_metadata.row_index").alias("row")).alias("_arrival"),
        F.concat_ws("@", path, F.unix_micros(changed)).alias("_file"),
    )
    return upsert(spark, table, rows, ["post_id"], "_arrival", source="_file").select(*raw.columns)


INCREMENTAL_COLUMNS = ["owner_id", *FEATURE_COLUMNS]


def apply_post_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Fold one batch of raw posts into the incremental feature table.

    The table keeps every kept row so far with its owner; after the batch
    each row's closed_count is recomputed from all rows of its owner (the
    label is 1 exactly for posts that count as closed), so earlier rows of
    owners seen again are updated. A batch id already applied is skipped;
    each application commits a new table version, so a stop half-way loses
    nothing. The batch's features feed both the counts and the table; they
    are materialised once, so the raw posts are read a single time.
    """
    version, current, note = latest(spark, table)
    done = applied_batches(note)
    if batch_id in done:
        return current
    shared_dir(spark)
    new_rows = base_features(kept_posts(batch)).select(
        "owner_id", *[c for c in FEATURE_COLUMNS if c != "closed_count"]
    ).checkpoint()
    old_rows = None if current is None else current.drop("closed_count")
    rows = new_rows if old_rows is None else old_rows.unionByName(new_rows)
    counts = rows.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("label").cast("int").alias("closed_count")
    )
    updated = rows.join(counts, "owner_id").select(*INCREMENTAL_COLUMNS)
    return commit(spark, table, updated, version + 1, {"batches": sorted(done | {batch_id})})


# Reference SQL (DuckDB) for the deterministic post jobs above.

def _date_sql(col: str) -> str:
    us = r"[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return (
        f"CASE WHEN regexp_full_match({col}, '{us}') THEN try_strptime({col}, '%m/%d/%Y %H:%M:%S') "
        f"WHEN regexp_full_match({col}, '{iso}') THEN try_strptime({col}, '%Y-%m-%d') END"
    )


def _raw_length_sql(col: str) -> str:
    stripped = f"regexp_replace({col}, '[\\r\\n]', '', 'g')"
    utf16 = (
        f"(length({stripped}) + "
        f"length(regexp_replace({stripped}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"
    )
    quotes = f"(length({col}) - length(replace({col}, '\"', '')))"
    enclosing = f"(CASE WHEN regexp_matches({col}, '[,\"\\r\\n]') THEN 2 ELSE 0 END)"
    return f"({utf16} + {quotes} + {enclosing})::INTEGER"


_PARSED_SQL = f"""(
  SELECT *, {_date_sql('created_at')} AS created_ts,
         {_date_sql('owner_created_at')} AS owner_created_ts,
         {_date_sql('closed_at')} AS closed_ts
  FROM posts
)"""

_CHECKED_SQL = f"""(
  SELECT *, CASE WHEN post_id IS NULL THEN 'missing_post_id'
                 WHEN owner_id IS NULL THEN 'missing_owner_id'
                 WHEN created_ts IS NULL THEN 'bad_created_at'
                 WHEN owner_created_ts IS NULL THEN 'bad_owner_created_at'
                 WHEN closed_at IS NOT NULL AND closed_ts IS NULL THEN 'bad_closed_at' END AS reason
  FROM {_PARSED_SQL}
)"""

_KEPT_SQL = f"(SELECT * FROM {_CHECKED_SQL} WHERE reason IS NULL)"

_FEATURES_SQL = f"""(
  SELECT post_id,
    (epoch_ms(created_ts) - epoch_ms(owner_created_ts)) / 86400000.0 AS owner_age_days,
    coalesce(reputation, 0)::INTEGER AS reputation,
    coalesce(answer_count, 0)::INTEGER AS answer_count,
    (sum(CASE WHEN status = 'open' THEN 0 ELSE 1 END) OVER (PARTITION BY owner_id))::INTEGER AS closed_count,
    {_raw_length_sql('body')} AS body_length,
    nullif(tag1, '') AS tag1, nullif(tag2, '') AS tag2, nullif(tag3, '') AS tag3,
    nullif(tag4, '') AS tag4, nullif(tag5, '') AS tag5,
    (CASE WHEN status = 'open' THEN 0 ELSE 1 END)::INTEGER AS label,
    owner_id, created_ts, closed_ts
  FROM {_KEPT_SQL}
)"""

MALFORMED_SPLIT_SQL = f"SELECT post_id, reason IS NULL AS ok, reason FROM {_CHECKED_SQL}"

DATES_NORMALIZE_SQL = f"SELECT post_id, created_ts, owner_created_ts, closed_ts FROM {_PARSED_SQL}"

BODY_LENGTH_SQL = f"""
SELECT post_id, '' AS title, {_raw_length_sql('body')} AS raw_length,
       length(body)::INTEGER AS decoded_length
FROM posts
"""

OWNER_AGE_SQL = f"""
SELECT post_id, (epoch_ms(created_ts) - epoch_ms(owner_created_ts)) / 86400000.0 AS owner_age_days
FROM {_PARSED_SQL}
"""

STATUS_LABEL_SQL = "SELECT post_id, (CASE WHEN status = 'open' THEN 0 ELSE 1 END)::INTEGER AS label FROM posts"

FEATURE_BUILD_SQL = f"""
SELECT post_id, owner_age_days, reputation, answer_count, closed_count, body_length,
       tag1, tag2, tag3, tag4, tag5, label
FROM {_FEATURES_SQL}
"""

OWNER_CLOSED_COUNTS_SQL = f"""
SELECT owner_id, count(*)::BIGINT AS n_posts,
       sum(CASE WHEN status = 'open' THEN 0 ELSE 1 END)::BIGINT AS closed_count
FROM {_KEPT_SQL} GROUP BY owner_id
"""

_PRIOR_SQL = f"""(
  SELECT f.*, (SELECT count(*) FROM {_KEPT_SQL} k
               WHERE k.owner_id = f.owner_id AND k.closed_ts < f.created_ts)::BIGINT AS prior_closed_count
  FROM {_FEATURES_SQL} f
)"""

PRIOR_CLOSED_COUNTS_SQL = f"SELECT post_id, owner_id, prior_closed_count FROM {_PRIOR_SQL}"

_TAGS_SQL = f"""(
  SELECT *, list_filter([tag1, tag2, tag3, tag4, tag5], lambda t: t IS NOT NULL AND t <> '') AS tags
  FROM {_KEPT_SQL}
)"""

TAG_VOCABULARY_SQL = f"""
SELECT tag, (row_number() OVER (ORDER BY tag) - 1)::INTEGER AS tag_id
FROM (SELECT DISTINCT unnest(tags) AS tag FROM {_TAGS_SQL})
"""

TAG_COUNTS_SQL = f"""
SELECT tag, sum(n)::BIGINT AS n, count(*)::BIGINT AS n_posts
FROM (
  SELECT t AS tag, len(list_filter(tags, lambda x: x = t)) AS n
  FROM (SELECT tags, unnest(list_distinct(tags)) AS t FROM {_TAGS_SQL})
) GROUP BY tag
"""

TAG_MULTI_HOT_SQL = f"""
WITH v AS ({TAG_VOCABULARY_SQL}),
m AS (SELECT map(list(tag), list(tag_id)) AS ids, count(*)::INTEGER AS width FROM v)
SELECT post_id, m.width AS width,
       list_sort(list_distinct(list_transform(tags, lambda t: m.ids[t]))) AS indices
FROM {_TAGS_SQL}, m
"""


def _screening_sql(source: str, columns: list[str]) -> str:
    unpivot = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {c}::DOUBLE AS value, label = 1 AS pos FROM {source}" for c in columns
    )
    return f"""
WITH l AS ({unpivot}),
r AS (
  SELECT feature, pos,
         rank() OVER (PARTITION BY feature ORDER BY value)
         + (count(*) OVER (PARTITION BY feature, value) - 1) / 2.0 AS midrank
  FROM l
),
s AS (
  SELECT feature, count(*) FILTER (WHERE pos) AS n_pos, count(*) FILTER (WHERE NOT pos) AS n_neg,
         sum(CASE WHEN pos THEN midrank ELSE 0 END) AS rs
  FROM r GROUP BY feature
),
u AS (
  SELECT feature, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,
         CASE WHEN n_pos > 0 AND n_neg > 0
              THEN (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos::DOUBLE * n_neg) END AS u
  FROM s
)
SELECT feature, n_pos, n_neg, u, greatest(u, 1 - u) AS strength,
       (row_number() OVER (ORDER BY greatest(u, 1 - u) DESC NULLS LAST, feature))::INTEGER AS rank
FROM u
"""


FEATURE_SCREENING_SQL = _screening_sql(_FEATURES_SQL, NUMERIC_FEATURES)
LEAKFREE_SCREENING_SQL = _screening_sql(_PRIOR_SQL, LEAKFREE_FEATURES)

LIBSVM_EXPORT_SQL = f"""
SELECT label::DOUBLE AS label,
       [owner_age_days, reputation::DOUBLE, answer_count::DOUBLE, closed_count::DOUBLE,
        body_length::DOUBLE] AS features
FROM {_FEATURES_SQL}
"""

REFERENCE_SQL = {
    "posts_malformed_split": MALFORMED_SPLIT_SQL,
    "post_dates_normalize": DATES_NORMALIZE_SQL,
    "post_body_length": BODY_LENGTH_SQL,
    "post_owner_age": OWNER_AGE_SQL,
    "post_status_label": STATUS_LABEL_SQL,
    "posts_feature_build": FEATURE_BUILD_SQL,
    "owner_closed_counts": OWNER_CLOSED_COUNTS_SQL,
    "owner_prior_closed_counts": PRIOR_CLOSED_COUNTS_SQL,
    "post_tag_vocabulary": TAG_VOCABULARY_SQL,
    "post_tag_counts": TAG_COUNTS_SQL,
    "post_tag_multi_hot": TAG_MULTI_HOT_SQL,
    "posts_libsvm_export": LIBSVM_EXPORT_SQL,
    "posts_feature_screening": FEATURE_SCREENING_SQL,
    "posts_leakfree_screening": LEAKFREE_SCREENING_SQL,
}
