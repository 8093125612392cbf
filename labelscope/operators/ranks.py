"""Tie-aware rank statistics: midranks and the Wilcoxon-Mann-Whitney U.

U is the share of (positive, negative) pairs in which the positive has the
larger value, ties counting one half; it equals the exact area under the ROC
curve. With p and q the positives and negatives at one value and b the
negatives at strictly smaller values, U = sum(p * (2b + q)) / (2 n_pos n_neg),
which needs only per-value counts and one running total, never a join of the
rows back to their ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelscope.operators.prefix import running_totals
from labelscope.session import shared_dir

_WIDE = "decimal(38,0)"


def usable(value: str | Column) -> Column:
    """True where a value can be ranked: neither null nor NaN."""
    c = F.col(value) if isinstance(value, str) else value
    return c.isNotNull() & ~F.isnan(c)


def truncated_is_one(label: str | Column) -> Column:
    """Positive class test: the label truncated toward zero equals 1."""
    c = F.col(label) if isinstance(label, str) else label
    return F.coalesce(c.cast("double").cast("long") == 1, F.lit(False))


def class_counts(
    df: DataFrame, value: str, positive: str, by: Sequence[str] = ()
) -> DataFrame:
    """Positives ``_p`` and negatives ``_q`` per (``by``, ``value``)."""
    pos = F.col(positive)
    return df.groupBy(*by, value).agg(
        F.sum(F.when(pos, 1).otherwise(0)).cast("long").alias("_p"),
        F.sum(F.when(pos, 0).otherwise(1)).cast("long").alias("_q"),
    )


def u_from_counts(counts: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """U per group from per-value class counts ``_p`` and ``_q``.

    Returns ``by`` columns, ``n_pos``, ``n_neg`` and ``u`` (null when a class
    is empty).
    """
    ranked = running_totals(counts, value, {"_b": "_q"}, by=by)

    def wide(c: str) -> Column:
        return F.col(c).cast(_WIDE)

    agg = ranked.groupBy(*by).agg(
        F.sum("_p").cast("long").alias("n_pos"),
        F.sum("_q").cast("long").alias("n_neg"),
        F.sum(wide("_p") * (wide("_b") * 2 + wide("_q"))).alias("_s"),
    )
    denom = F.col("n_pos").cast("double") * F.col("n_neg").cast("double") * 2.0
    return agg.select(
        *by,
        "n_pos",
        "n_neg",
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("_s").cast("double") / denom,
        ).alias("u"),
    )


def rank_auc(df: DataFrame, value: str, positive: str, by: Sequence[str] = ()) -> DataFrame:
    """Normalised Wilcoxon-Mann-Whitney U of ``value`` per ``by`` group.

    ``positive`` is a boolean column. Rows with a null or NaN value are
    skipped. Returns ``by``, ``n_pos``, ``n_neg``, ``u``.
    """
    rows = df.filter(usable(value))
    return u_from_counts(class_counts(rows, value, positive, by), value, by)


def sparse_rank_auc(
    nonzero: DataFrame,
    totals: DataFrame,
    by: Sequence[str],
    feature: str = "feature",
    value: str = "value",
    positive: str = "positive",
) -> DataFrame:
    """U of every feature when most values are zero and stored implicitly.

    ``nonzero`` holds one row per stored non-zero entry (``by``, ``feature``,
    ``value``, ``positive``). ``totals`` holds, per ``by`` group and for every
    feature that must be reported, the class sizes ``n_pos`` and ``n_neg``.
    The zero group of each feature is derived from those totals, so implicit
    zeros are ranked like any other value and a feature never stored gets
    U = 0.5 (null if a class is empty). Returns ``by``, ``feature``,
    ``n_pos``, ``n_neg``, ``u``.
    """
    keys = [*by, feature]
    nz = class_counts(
        nonzero.filter(usable(value) & (F.col(value) != 0)), value, positive, keys
    )
    nz_tot = nz.groupBy(*keys).agg(
        F.sum("_p").alias("_nzp"), F.sum("_q").alias("_nzq")
    )
    zeros = (
        totals.join(nz_tot, keys, "left")
        .select(
            *keys,
            F.lit(0.0).alias(value),
            (F.col("n_pos") - F.coalesce("_nzp", F.lit(0))).cast("long").alias("_p"),
            (F.col("n_neg") - F.coalesce("_nzq", F.lit(0))).cast("long").alias("_q"),
        )
    )
    counts = nz.select(*keys, F.col(value).cast("double").alias(value), "_p", "_q")
    result = u_from_counts(counts.unionByName(zeros), value, keys)
    # Class sizes come from the totals so that features with no stored entry
    # and empty classes still report them.
    return result.drop("n_pos", "n_neg").join(totals, keys, "right").select(
        *keys, "n_pos", "n_neg", F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.coalesce(F.col("u"), F.lit(0.5)),
        ).alias("u")
    )


def midranks(
    df: DataFrame, value: str, by: Sequence[str] = (), name: str = "midrank"
) -> DataFrame:
    """Ascending 1-based rank of ``value`` within ``by``, ties sharing the mean.

    midrank = b + (t + 1) / 2 with b the rows of the group with a smaller
    value and t those with an equal one. Null and NaN values get a null rank.
    Every input row is returned once.

    The rows are dealt into ranges of the value and ranked there; they are
    never joined to a table of ranks. A value that very many rows share fills
    several ranges. Such a value is the first or last of each range it is in, so
    its rank is put together from at most two rows per range.
    """
    by = list(by)
    ok = usable(value)
    numbered = df.filter(ok).withColumn("_spread", F.monotonically_increasing_id())
    ranged = numbered.repartitionByRange(*by, value, "_spread").drop("_spread").withColumn("_range", F.spark_partition_id())
    shared_dir(df.sparkSession)
    ranged = ranged.checkpoint()

    in_group = Window.partitionBy("_range", *by).orderBy(value)
    local = ranged.withColumn("_below", F.rank().over(in_group) - 1).withColumn(
        "_equal", F.count(F.lit(1)).over(Window.partitionBy("_range", *by, value))
    )
    group, key = F.struct(F.lit(0), *by), F.struct(*by, value)
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_range", group.alias("_group")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    ).filter("_before > 0")

    ends = ranged.groupBy("_range").agg(F.array_distinct(F.array(F.min(key), F.max(key))).alias("_keys"))
    cut = ends.select(F.explode("_keys").alias("_key")).groupBy("_key").count().filter("count > 1").select("_key")
    parts = local.withColumn("_key", key).join(F.broadcast(cut), "_key", "left_semi")
    parts = parts.groupBy("_key", "_range", group.alias("_group")).agg(F.first("_below").alias("_below"), F.first("_equal").alias("_equal"))
    parts = parts.join(before, ["_range", "_group"], "left").withColumn("_below", F.col("_below") + F.coalesce("_before", F.lit(0)))
    whole = parts.groupBy("_key").agg(F.min("_below").alias("_all_below"), F.sum("_equal").alias("_all_equal"))

    placed = (
        local.withColumns({"_group": group, "_key": key})
        .join(F.broadcast(before), ["_range", "_group"], "left")
        .join(F.broadcast(whole), "_key", "left")
    )
    below = F.coalesce("_all_below", F.col("_below") + F.coalesce("_before", F.lit(0)))
    rank = below + (F.coalesce("_all_equal", "_equal") + 1) / 2.0
    unranked = df.filter(F.coalesce(~ok, F.lit(True))).withColumn(name, F.lit(None).cast("double"))
    return placed.select(*df.columns, rank.alias(name)).unionByName(unranked)


def binary_u(a_pos: Column, a_neg: Column, n_pos: Column, n_neg: Column) -> Column:
    """U of a 0/1 feature held by ``a_pos`` of ``n_pos`` positives and ``a_neg`` of ``n_neg`` negatives.

    Pairs where the positive has the 1 and the negative the 0 count fully,
    ties (both 1 or both 0) count half. Null when a class is empty; a feature
    nobody holds gives 0.5.
    """
    a1, a0, n1, n0 = (c.cast("double") for c in (a_pos, a_neg, n_pos, n_neg))
    wins = a1 * (n0 - a0)
    ties = a1 * a0 + (n1 - a1) * (n0 - a0)
    return F.when((n1 > 0) & (n0 > 0), (wins + ties * 0.5) / (n1 * n0))


def one_vs_rest_u(
    df: DataFrame, value: str, cls: str, by: Sequence[str] = ()
) -> DataFrame:
    """U of ``value`` for every class present against all other rows, per ``by``.

    Midranks are taken once over all rows of a ``by`` group; a class's rank
    sum is then sum over values of p_c(v) (T(<v) + (t(v) + 1) / 2), with
    p_c(v) its rows at v, t(v) all rows at v and T(<v) all rows below v, and
    U_c = (R_c - n_c (n_c + 1) / 2) / (n_c (N - n_c)). One running total
    serves every class, and the work follows the distinct (class, value)
    pairs rather than classes x rows. Returns ``by``, ``cls``, ``n_pos``,
    ``n_neg``, ``u`` (null when the rest is empty).
    """
    by = list(by)
    rows = df.filter(usable(value))
    per_value = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_t"))
    below = running_totals(per_value, value, {"_tb": "_t"}, by=by)
    per_class = rows.groupBy(*by, cls, value).agg(F.count(F.lit(1)).alias("_pc"))
    wide = "decimal(38,0)"
    twice_rank = F.col("_tb").cast(wide) * 2 + F.col("_t").cast(wide) + 1
    sums = per_class.join(below, [*by, value]).groupBy(*by, cls).agg(
        F.sum("_pc").cast("long").alias("n_pos"),
        F.sum(F.col("_pc").cast(wide) * twice_rank).alias("_r2"),
    )
    totals = per_value.groupBy(*by).agg(F.sum("_t").cast("long").alias("_n")) if by else None
    keyed = sums.join(totals, by) if by else sums.withColumn("_n", F.sum("n_pos").over(Window.partitionBy()))
    n_pos = F.col("n_pos").cast("double")
    n_neg = (F.col("_n") - F.col("n_pos")).cast("long")
    u = (F.col("_r2").cast("double") - n_pos * (n_pos + 1.0)) / (2.0 * n_pos * n_neg.cast("double"))
    return keyed.select(
        *by, cls, "n_pos", n_neg.alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (n_neg > 0), u).alias("u"),
    )
