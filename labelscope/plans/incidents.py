"""Jobs over incident reports: code encoding, cyclic time features, screening.

An incident becomes a multi-class labelled vector: its category's code as
the label, and seven features: time of day on the unit circle (noon at angle
0), recorded weekday on the unit circle (Sunday at angle 0), the district's
code, and longitude and latitude as given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelscope.functions.cyclic import cyclic_cos, cyclic_cos_sql, cyclic_sin, cyclic_sin_sql
from labelscope.operators.logistic import fit_one_vs_rest, margins
from labelscope.operators.models import sigmoid
from labelscope.operators.ranks import one_vs_rest_u
from labelscope.operators.roc import roc_auc
from labelscope.session import output_dir, shared_dir
from labelscope.sources.libsvm import libsvm_dense_line
from labelscope.sources.sinks import write_lines, write_table
from labelscope.sources.tables import code_list, read_table

# Exactly yyyy-MM-dd HH:mm:ss with a valid 24-hour time.
EXACT_TIME = r"^(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"
NOON_SECONDS = 43_200
DAY_SECONDS = 86_400
INCIDENT_SCHEMA = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("occurred_at", T.StringType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def with_code_id(spark: SparkSession, data_dir: str, rows: DataFrame, name: str) -> DataFrame:
    """Add ``<name>_id``, the 0-based place of column ``name`` in the code list of that name.

    Names must match exactly (case and spaces count); unknown ones and null give null.
    """
    codes = code_list(spark, data_dir, name).select(F.col("code").alias(name), F.col("code_id").cast("int").alias(f"{name}_id"))
    return rows.join(codes, name, "left")


def seconds_of_day(c: str = "occurred_at") -> Column:
    """Seconds since midnight of an exactly formatted valid time, else null."""
    def part(i: int) -> Column:
        return F.regexp_extract(F.col(c), EXACT_TIME, i).cast("int")

    valid = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit("UTC"))
    return F.when(F.col(c).rlike(EXACT_TIME) & valid.isNotNull(), part(4) * 3600 + part(5) * 60 + part(6))


def day_sin_cos(seconds: Column) -> tuple[Column, Column]:
    """Time of day on the unit circle with noon at angle 0."""
    t = seconds - NOON_SECONDS
    return cyclic_sin(t, DAY_SECONDS), cyclic_cos(t, DAY_SECONDS)


def week_sin_cos(day: Column) -> tuple[Column, Column]:
    """Weekday number on the unit circle with Sunday (0) at angle 0."""
    return cyclic_sin(day, 7), cyclic_cos(day, 7)


def encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with the ids of their category, weekday and district, and the seconds of the day."""
    rows = incidents(spark, data_dir)
    for name in ("category", "weekday", "district"):
        rows = with_code_id(spark, data_dir, rows, name)
    return rows.withColumn("seconds", seconds_of_day())


def incident_code_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Category, weekday and district names replaced by their list positions.

    Each distinct unknown name (including null) is reported with its list
    and row count in ``<out_dir>/unknown_names``.
    """
    enc = encoded(spark, data_dir)
    unknown = None
    for list_name, name_col, id_col in (
        ("category", "category", "category_id"),
        ("weekday", "weekday", "weekday_id"),
        ("district", "district", "district_id"),
    ):
        part = enc.filter(F.col(id_col).isNull()).groupBy(F.col(name_col).alias("name")).agg(
            F.count(F.lit(1)).alias("n")
        ).withColumn("list_name", F.lit(list_name))
        unknown = part if unknown is None else unknown.unionByName(part)
    write_table(unknown, f"{output_dir(spark, 'incident_code_encode', out_dir)}/unknown_names")
    return enc.select("incident_id", "category_id", "weekday_id", "district_id")


def incident_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time of day on the unit circle, noon at angle 0."""
    day_sin, day_cos = day_sin_cos(seconds_of_day())
    return incidents(spark, data_dir).select(
        "incident_id", day_sin.alias("day_sin"), day_cos.alias("day_cos")
    )


def incident_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded weekday on the unit circle, Sunday at angle 0."""
    week_sin, week_cos = week_sin_cos(F.col("weekday_id"))
    return with_code_id(spark, data_dir, incidents(spark, data_dir), "weekday").select(
        "incident_id", week_sin.alias("week_sin"), week_cos.alias("week_cos")
    )


REJECT_CHECKS = [
    ("unknown_category", "category_id IS NULL"),
    ("bad_time", "seconds IS NULL"),
    ("unknown_weekday", "weekday_id IS NULL"),
    ("unknown_district", "district_id IS NULL"),
    ("missing_position", "longitude IS NULL OR latitude IS NULL"),
]


def labelled_incidents(enc: DataFrame) -> DataFrame:
    """Add ``reason`` (first failed check), ``label`` and the 7 ``features``."""
    reason = None
    for name, cond in REJECT_CHECKS:
        reason = F.when(F.expr(cond), name) if reason is None else reason.when(F.expr(cond), name)
    day_sin, day_cos = day_sin_cos(F.col("seconds"))
    week_sin, week_cos = week_sin_cos(F.col("weekday_id"))
    features = F.array(
        day_sin, day_cos, week_sin, week_cos,
        F.col("district_id").cast("double"), F.col("longitude"), F.col("latitude"),
    )
    return enc.withColumn("reason", reason).withColumn(
        "label", F.col("category_id").cast("double")
    ).withColumn("features", features)


def incident_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_incidents(encoded(spark, data_dir))
    return rows.filter(F.col("reason").isNull()).select("incident_id", "label", "features")


def incidents_libsvm_convert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incidents as multi-class labelled vectors; rejects kept with their reason.

    Writes LibSVM text (category id label, indices 1-7) to ``<out_dir>/libsvm``
    and the rejected rows with a reason to ``<out_dir>/rejects``.
    """
    rows = labelled_incidents(encoded(spark, data_dir))
    out = output_dir(spark, "incidents_libsvm_convert", out_dir)
    raw_cols = INCIDENT_SCHEMA.fieldNames()
    write_table(rows.filter(F.col("reason").isNotNull()).select(*raw_cols, "reason"), f"{out}/rejects")
    kept = rows.filter(F.col("reason").isNull()).select("incident_id", "label", "features")
    write_lines(kept.select(libsvm_dense_line(F.col("label"), F.col("features")).alias("line")), f"{out}/libsvm")
    return kept


def incident_category_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and share of each category among valid incident vectors."""
    vec = incident_vectors(spark, data_dir)
    counts = vec.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    names = read_table(spark, data_dir, "code_lists").filter(F.col("list_name") == "category").select(
        F.col("code_id").cast("double").alias("label"), F.col("code").alias("category")
    ).dropDuplicates(["label"])
    total = vec.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(0))
    return (
        counts.join(names, "label", "left")
        .withColumn("_k", F.lit(0))
        .join(total, "_k")
        .select("label", "category", "n", (F.col("n") / F.col("_total")).alias("share"))
    )


def incident_category_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """U of each of the seven features for every category against the rest."""
    shared_dir(spark)
    vec = incident_vectors(spark, data_dir).checkpoint()
    long = vec.select(
        F.col("label").cast("int").alias("category_id"),
        F.posexplode("features").alias("feature", "value"),
    )
    return one_vs_rest_u(long, "value", "category_id", by=["feature"]).select(
        "category_id", F.col("feature").cast("int").alias("feature"), "n_pos", "n_neg", "u"
    )


def incident_logistic_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One logistic model per incident category, and how well the largest margin names the category.

    Rows of a category are its model's positives, all others its negatives.
    Each incident is predicted as the category with the largest margin, the
    first in the category list on a tie. ``auc`` is the 20-bin ROC area of the
    category's own probability.
    """
    shared_dir(spark)
    rows = incident_vectors(spark, data_dir).select(F.col("label").cast("int").alias("label"), "features").checkpoint()
    present = sorted(r["label"] for r in rows.select("label").distinct().collect())
    schema = "category_id int, " + ", ".join(f"w{i} double" for i in range(1, 8))
    weights = fit_one_vs_rest(rows, present) if present else {}
    models = spark.createDataFrame([(c, *map(float, w)) for c, w in weights.items()], schema)

    ids = F.array(*map(F.lit, present)).cast("array<int>")
    scored = rows.withColumn("margins", margins(F.col("features"), weights).cast("array<double>"))
    largest = F.array_position("margins", F.array_max("margins")).cast("int") - 1
    pairs = scored.select("label", F.get(ids, largest).alias("predicted"))
    pairs = pairs.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    hit = F.col("label") == F.col("predicted")
    sides = pairs.select(F.inline(F.array(
        F.struct(F.col("label").alias("category_id"), F.col("n").alias("n_pos"), F.when(hit, F.col("n")).otherwise(0).alias("tp"), F.lit(0).alias("named")),
        F.struct(F.col("predicted").alias("category_id"), F.lit(0).alias("n_pos"), F.lit(0).alias("tp"), F.col("n").alias("named")),
    )))
    counts = sides.groupBy("category_id").agg(F.sum("n_pos").alias("n_pos"), F.sum("tp").alias("tp"), F.sum("named").alias("named"))

    by_category = scored.select("label", F.posexplode("margins").alias("at", "margin")).select(
        F.get(ids, F.col("at")).alias("category_id"), "label", sigmoid(F.col("margin")).alias("p")
    )
    areas = roc_auc(by_category.withColumn("positive", F.col("label") == F.col("category_id")), "p", "positive", ["category_id"])
    names = read_table(spark, data_dir, "code_lists").filter("list_name = 'category'").select(
        F.col("code_id").alias("category_id"), F.col("code").alias("category")
    ).dropDuplicates(["category_id"])
    n = rows.count()
    return (
        models.join(counts, "category_id").join(names, "category_id").join(areas, "category_id", "left")
        .select(
            "category_id", "category", *[f"w{i}" for i in range(1, 8)], "n_pos", "tp",
            (F.col("named") - F.col("tp")).alias("fp"), (F.col("n_pos") - F.col("tp")).alias("fn"),
            (F.lit(n) - F.col("n_pos") - F.col("named") + F.col("tp")).alias("tn"), "auc",
        )
    )


def read_incidents_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the incident CSV export: header, fixed schema, no inference.

    Text is kept exactly as written (case and trailing spaces) and empty
    fields read as null. A record with other than 7 fields fails the job, also
    where only some columns are read.
    """
    return (
        spark.read.schema(INCIDENT_SCHEMA)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("columnPruning", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


# Reference SQL (DuckDB) for the deterministic incident jobs above.

_CODES_SQL = """(
  SELECT i.*, c.code_id AS category_id, w.code_id AS weekday_id, d.code_id AS district_id,
    CASE WHEN regexp_full_match(occurred_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              AND try_strptime(occurred_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN hour(strptime(occurred_at, '%Y-%m-%d %H:%M:%S')) * 3600
              + minute(strptime(occurred_at, '%Y-%m-%d %H:%M:%S')) * 60
              + second(strptime(occurred_at, '%Y-%m-%d %H:%M:%S')) END AS seconds
  FROM incidents i
  LEFT JOIN (SELECT DISTINCT code, code_id FROM code_lists WHERE list_name = 'category') c ON c.code = i.category
  LEFT JOIN (SELECT DISTINCT code, code_id FROM code_lists WHERE list_name = 'weekday') w ON w.code = i.weekday
  LEFT JOIN (SELECT DISTINCT code, code_id FROM code_lists WHERE list_name = 'district') d ON d.code = i.district
)"""

_DAY_SIN = cyclic_sin_sql("seconds - 43200", DAY_SECONDS)
_DAY_COS = cyclic_cos_sql("seconds - 43200", DAY_SECONDS)
_WEEK_SIN = cyclic_sin_sql("weekday_id", 7)
_WEEK_COS = cyclic_cos_sql("weekday_id", 7)

CODE_ENCODE_SQL = f"""
SELECT incident_id, category_id::INTEGER AS category_id, weekday_id::INTEGER AS weekday_id,
       district_id::INTEGER AS district_id
FROM {_CODES_SQL}
"""

TIME_OF_DAY_SQL = f"SELECT incident_id, {_DAY_SIN} AS day_sin, {_DAY_COS} AS day_cos FROM {_CODES_SQL}"

DAY_OF_WEEK_SQL = f"SELECT incident_id, {_WEEK_SIN} AS week_sin, {_WEEK_COS} AS week_cos FROM {_CODES_SQL}"

_VECTORS_SQL = f"""(
  SELECT incident_id, category_id::DOUBLE AS label,
         [{_DAY_SIN}, {_DAY_COS}, {_WEEK_SIN}, {_WEEK_COS}, district_id::DOUBLE,
          longitude, latitude] AS features
  FROM {_CODES_SQL}
  WHERE category_id IS NOT NULL AND seconds IS NOT NULL AND weekday_id IS NOT NULL
    AND district_id IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
)"""

LIBSVM_CONVERT_SQL = f"SELECT * FROM {_VECTORS_SQL}"

CATEGORY_PRIORS_SQL = f"""
SELECT v.label, c.code AS category, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM {_VECTORS_SQL} v
LEFT JOIN (SELECT DISTINCT code, code_id FROM code_lists WHERE list_name = 'category') c
  ON c.code_id = v.label
GROUP BY v.label, c.code
"""

CATEGORY_SCREENING_SQL = f"""
WITH l AS (
  SELECT label::INTEGER AS category_id, (f - 1)::INTEGER AS feature, features[f] AS value
  FROM {_VECTORS_SQL}, LATERAL (SELECT unnest(range(1, 8)) AS f)
),
r AS (
  SELECT category_id, feature,
         rank() OVER (PARTITION BY feature ORDER BY value)
         + (count(*) OVER (PARTITION BY feature, value) - 1) / 2.0 AS midrank,
         count(*) OVER (PARTITION BY feature) AS n_all
  FROM l
),
s AS (
  SELECT category_id, feature, count(*) AS n_pos, any_value(n_all) - count(*) AS n_neg,
         sum(midrank) AS rs
  FROM r GROUP BY category_id, feature
)
SELECT category_id, feature, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,
       CASE WHEN n_neg > 0 THEN (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos::DOUBLE * n_neg) END AS u
FROM s
"""

REFERENCE_SQL = {
    "incident_code_encode": CODE_ENCODE_SQL,
    "incident_time_of_day": TIME_OF_DAY_SQL,
    "incident_day_of_week": DAY_OF_WEEK_SQL,
    "incidents_libsvm_convert": LIBSVM_CONVERT_SQL,
    "incident_category_priors": CATEGORY_PRIORS_SQL,
    "incident_category_screening": CATEGORY_SCREENING_SQL,
}
