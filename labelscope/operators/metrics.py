"""Classifier evaluation: confusion counts, precision, weighted F1, cross-entropy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_counts(
    df: DataFrame, predicted: str, actual: str, by: Sequence[str] = ()
) -> DataFrame:
    """tp, fp, fn, tn per ``by`` group from two boolean columns, in one pass."""
    p, a = F.col(predicted), F.col(actual)

    def count(cond: Column) -> Column:
        return F.count_if(cond).cast("long")

    return df.groupBy(*by).agg(
        count(p & a).alias("tp"),
        count(p & ~a).alias("fp"),
        count(~p & a).alias("fn"),
        count(~p & ~a).alias("tn"),
    )


def _f1(precision: Column, recall: Column) -> Column:
    f1 = F.try_divide(precision * recall * 2.0, precision + recall)
    return F.coalesce(f1, F.lit(0.0))


def precision_expr(tp: str = "tp", fp: str = "fp") -> Column:
    """TP / (TP + FP), null when nothing is predicted positive."""
    return F.try_divide(F.col(tp).cast("double"), (F.col(tp) + F.col(fp)).cast("double"))


def weighted_f1_expr(tp: str = "tp", fp: str = "fp", fn: str = "fn", tn: str = "tn") -> Column:
    """Per-class F1 averaged with weights equal to each class's label share.

    Class 0 uses tn as its true positives. An F1 whose precision or recall is
    undefined, or whose precision + recall is 0, counts as 0.
    """
    tp_, fp_, fn_, tn_ = (F.col(c).cast("double") for c in (tp, fp, fn, tn))
    f1_pos = _f1(F.try_divide(tp_, tp_ + fp_), F.try_divide(tp_, tp_ + fn_))
    f1_neg = _f1(F.try_divide(tn_, tn_ + fn_), F.try_divide(tn_, tn_ + fp_))
    n = tp_ + fp_ + fn_ + tn_
    return F.try_divide(f1_pos * (tp_ + fn_) + f1_neg * (tn_ + fp_), n)


def classification_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``precision`` and ``weighted_f1`` from confusion counts."""
    return counts.select(
        *by,
        precision_expr().alias("precision"),
        weighted_f1_expr().alias("weighted_f1"),
    )


def row_cross_entropy(p: Column, y: Column) -> Column:
    """Cost of one probability ``p`` against a 0/1 label ``y``.

    -y ln p - (1 - y) ln(1 - p). At p = 0 or 1 the cost is 0 when p equals y
    and +infinity otherwise, so a confident mistake makes the total infinite
    instead of being skipped as a null logarithm.
    """
    edge = (p == 0.0) | (p == 1.0)
    return (
        F.when(edge & (p == y), F.lit(0.0))
        .when(edge, F.lit(float("inf")))
        .otherwise(-y * F.log(p) - (1.0 - y) * F.log(1.0 - p))
    )


def logistic_loss(z: Column, y: Column) -> Column:
    """Stable logistic cross-entropy of margin ``z``: max(z,0) - y z + ln(1+e^-|z|)."""
    return F.greatest(z, F.lit(0.0)) - y * z + F.log1p(F.exp(-F.abs(z)))
