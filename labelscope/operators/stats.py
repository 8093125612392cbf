"""Per-feature and per-class statistics of labelled vectors.

Vectors are ``array<double>`` columns. Sums and means are computed from the
non-zero entries only and completed with the zero count derived from row
totals, so sparse inputs (hundreds of mostly-zero features) cost in
proportion to their stored entries, not their width. Covariances are sums of
matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nonzero_entries(df: DataFrame, by: Sequence[str], features: str = "features") -> DataFrame:
    """One row per non-zero position: ``by``, ``feature`` (0-based), ``value``."""
    entries = F.filter(
        F.transform(F.col(features), lambda v, i: F.struct(i.alias("feature"), v.alias("value"))),
        lambda e: e["value"] != 0,
    )
    return df.select(*by, F.explode(entries).alias("_e")).select(
        *by, F.col("_e.feature").alias("feature"), F.col("_e.value").alias("value")
    )


def group_sizes(df: DataFrame, by: Sequence[str], features: str = "features") -> DataFrame:
    """Rows ``n`` and vector width ``d`` per ``by`` group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size(features)).alias("d")
    )


def every_feature(sizes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Expand group sizes to one row per (``by``, ``feature``) for 0..d-1."""
    return sizes.select(
        *by, "n", F.explode(F.sequence(F.lit(0), F.col("d") - 1)).alias("feature")
    )


def column_stats(df: DataFrame, by: Sequence[str], features: str = "features") -> DataFrame:
    """n, mean, sample variance, min and max of every position per ``by``.

    The non-zero part is summarised with Spark's stable moments and merged
    with the implicit zeros by the pairwise update of Chan et al., which is
    exact: M2 = M2_nz + mean_nz^2 * n_nz * n_zero / n.
    """
    by = list(by)
    nz = nonzero_entries(df, by, features).groupBy(*by, "feature").agg(
        F.count(F.lit(1)).alias("n_nz"),
        F.sum("value").alias("s_nz"),
        F.avg("value").alias("m_nz"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("m2_nz"),
        F.min("value").alias("min_nz"),
        F.max("value").alias("max_nz"),
    )
    full = every_feature(group_sizes(df, by, features), by).join(nz, [*by, "feature"], "left")
    n = F.col("n").cast("double")
    n_nz = F.coalesce(F.col("n_nz"), F.lit(0)).cast("double")
    n_zero = n - n_nz
    m2 = F.coalesce(F.col("m2_nz"), F.lit(0.0)) + F.coalesce(
        F.col("m_nz") * F.col("m_nz") * n_nz * n_zero / n, F.lit(0.0)
    )
    has_zero = n_zero > 0
    return full.select(
        *by,
        F.col("feature").cast("int").alias("feature"),
        F.col("n").cast("long").alias("n"),
        (F.coalesce(F.col("s_nz"), F.lit(0.0)) / n).alias("mean"),
        F.when(F.col("n") > 1, m2 / (n - 1)).alias("variance"),
        _with_zero(F.least, F.col("min_nz"), has_zero).alias("min"),
        _with_zero(F.greatest, F.col("max_nz"), has_zero).alias("max"),
    )


def _with_zero(pick, nz_value: Column, has_zero: Column) -> Column:
    return (
        F.when(nz_value.isNull(), F.lit(0.0))
        .when(has_zero, pick(nz_value, F.lit(0.0)))
        .otherwise(nz_value)
    )


def class_priors(df: DataFrame, by: Sequence[str], cls: str) -> DataFrame:
    """Row count ``n`` and ``share`` of each class within each ``by`` group."""
    counts = df.groupBy(*by, cls).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts.select(*by, cls, "n", (F.col("n") / total).alias("share"))


def class_means(df: DataFrame, by: Sequence[str], features: str = "features") -> DataFrame:
    """Mean of every position per ``by`` group: ``by``, feature, n, mean."""
    by = list(by)
    sums = nonzero_entries(df, by, features).groupBy(*by, "feature").agg(
        F.sum("value").alias("_s")
    )
    full = every_feature(group_sizes(df, by, features), by).join(sums, [*by, "feature"], "left")
    return full.select(
        *by,
        F.col("feature").cast("int").alias("feature"),
        F.col("n").cast("long").alias("n"),
        (F.coalesce(F.col("_s"), F.lit(0.0)) / F.col("n")).alias("mean"),
    )


def class_scatter(
    df: DataFrame, by: Sequence[str], features: str = "features"
) -> DataFrame:
    """Sum of centred cross-products per ``by`` group and position pair i <= j.

    Returns ``by``, ``i``, ``j``, ``n`` (group rows) and ``scatter`` =
    sum over rows of (x_i - m_i)(x_j - m_j). The group means are taken off
    first. Each task then adds up one matrix per group by matrix products, so
    wide vectors cost no row per pair of positions; a task holds as many
    matrices as it meets groups, which must be few.
    """
    by = list(by)
    keys = [df.schema[c] for c in by]
    schema = T.StructType([*keys, T.StructField("i", T.IntegerType()), T.StructField("n", T.LongType()), T.StructField("row", T.ArrayType(T.DoubleType()))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple, list] = {}
        types: list[pa.DataType] = []
        for batch in batches:
            types = [batch.column(c).type for c in by]
            places: dict[tuple, list[int]] = {}
            for place, key in enumerate(zip(*(batch.column(c).to_pylist() for c in by)) if by else [()] * batch.num_rows):
                places.setdefault(key, []).append(place)
            for key, rows in places.items():
                x = batch.column("_x").take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)
                found = total.setdefault(key, [0, 0.0])
                found[0] += len(rows)
                found[1] = found[1] + x.T @ x
        for key, (n, products) in total.items():
            width = len(products)
            columns = [pa.array([k] * width, t) for k, t in zip(key, types)]
            columns += [pa.array(range(width), pa.int32()), pa.array([n] * width, pa.int64()), pa.array(list(products), pa.list_(pa.float64()))]
            yield pa.record_batch(columns, [*by, "i", "n", "row"])

    centred = center(df, by, features).select(*by, F.col(features).alias("_x"))
    parts = centred.mapInArrow(add, schema).select(*by, "i", "n", F.posexplode("row").alias("j", "part")).filter("i <= j")
    return parts.groupBy(*by, "i", "j").agg(F.sum("n").alias("n"), F.sum("part").alias("scatter"))


def class_covariance(
    df: DataFrame, group: Sequence[str], cls: str, divisor: str = "total", features: str = "features"
) -> DataFrame:
    """Per-class covariance with the group's total rows or the class's rows as divisor.

    ``divisor="total"`` divides each class's scatter by the row count of the
    whole ``group`` (both classes), as the quadratic scorer does;
    ``divisor="class"`` by the class's own row count, as the Gaussian
    posterior does. Returns ``group``, ``cls``, ``i``, ``j``, ``cov``.
    """
    group = list(group)
    scatter = class_scatter(df, [*group, cls], features)
    if divisor == "class":
        denom = F.col("n")
        src = scatter
    elif divisor == "total":
        if not group:
            raise ValueError("divisor='total' needs at least one group column")
        totals = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_total"))
        src = scatter.join(totals, group)
        denom = F.col("_total")
    else:
        raise ValueError(f"divisor must be 'total' or 'class', not {divisor!r}")
    return src.select(*group, cls, "i", "j", (F.col("scatter") / denom).alias("cov"))


def feature_arrays(stats: DataFrame, by: Sequence[str], *cols: str) -> DataFrame:
    """Gather per-feature rows into one array per column, in feature order."""
    gathered = stats.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("feature", *cols))).alias("_v")
    )

    def field(name: str) -> Column:
        return F.transform("_v", lambda e: e[name]).alias(name)

    return gathered.select(*by, *[field(c) for c in cols])


def standardize(
    df: DataFrame, by: Sequence[str], features: str = "features", stats: DataFrame | None = None
) -> DataFrame:
    """(x - mean) / sd per position, with sd the sample standard deviation.

    Statistics come from ``stats`` (as returned by :func:`column_stats`) or
    from ``df`` itself. A position with sd 0 (or undefined) becomes 0. The
    groups are few and their arrays as wide as one vector, so they are broadcast
    and no group's vectors are gathered in one task.
    """
    by = list(by)
    stats = stats if stats is not None else column_stats(df, by, features)
    arrays = feature_arrays(
        stats.withColumn("sd", F.sqrt("variance")), by, "mean", "sd"
    )
    scaled = F.zip_with(
        F.zip_with(F.col(features), F.col("mean"), lambda x, m: x - m),
        F.col("sd"),
        lambda c, s: F.when(s > 0, c / s).otherwise(F.lit(0.0)),
    )
    return df.join(F.broadcast(arrays), by).withColumn(features, scaled).drop("mean", "sd")


def center(df: DataFrame, by: Sequence[str], features: str = "features") -> DataFrame:
    """Subtract from each vector the mean vector of its ``by`` group."""
    by = list(by)
    arrays = feature_arrays(class_means(df, by, features), by, "mean")
    centred = F.zip_with(F.col(features), F.col("mean"), lambda x, m: x - m)
    return df.join(F.broadcast(arrays), by).withColumn(features, centred).drop("mean")
