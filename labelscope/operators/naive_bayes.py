"""Multinomial naive Bayes over token sets, scored out of fold from one count table.

A model without one fold is the model of all rows minus that fold's counts, so
tokens are counted once, per class and fold, however many folds there are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scores this close count as equal; the class with the lowest id then wins.
TIE = 1e-9


def held_back_counts(rows: DataFrame, folds: int) -> DataFrame:
    """Rows with each (``token``, ``class_id``) outside every fold, and in all folds last: array ``n``.

    ``rows`` has ``class_id``, ``fold`` and ``tokens`` (distinct).
    """
    tokens = rows.select("class_id", "fold", F.explode("tokens").alias("token"))
    inside = [F.count_if(F.col("fold") == f) for f in range(folds)]
    counts = tokens.groupBy("token", "class_id").agg(F.count(F.lit(1)).alias("total"), F.array(*inside).alias("inside"))
    outside = F.transform("inside", lambda n: F.col("total") - n)
    return counts.select("token", "class_id", F.concat(outside, F.array("total")).alias("n"))


def out_of_fold_classes(rows: DataFrame, folds: int) -> DataFrame:
    """Add ``predicted_id``, the likeliest class by a model that has not seen the row's fold.

    ``rows`` has ``row_id`` (unique), ``tokens`` (distinct), ``class_id`` and
    ``fold``. Both are null in rows without a known class, which train nothing
    and are predicted from all others. It should be stored, since it is
    read several times. A token adds ln((h + 1) / (H + V)) to a class's score, with h
    training rows of the class that hold it, H the sum of h over all tokens and
    V the distinct training tokens; tokens that no training row holds are
    passed over. The result is null where nothing is left to train on.
    """
    known = rows.filter(F.col("class_id").isNotNull())
    sizes = {(r["class_id"], r["fold"]): r["n"] for r in known.groupBy("class_id", "fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    classes = sorted({c for c, _ in sizes})
    if not classes:
        return rows.withColumn("predicted_id", F.lit(None).cast("int"))

    models = range(folds + 1)
    counts = held_back_counts(known, folds).checkpoint()
    per_class = counts.groupBy("class_id").agg(F.array(*[F.sum(F.col("n")[f]) for f in models]).alias("n"))
    held = {r["class_id"]: r["n"] for r in per_class.collect()}
    by_token = counts.groupBy("token").agg(
        F.map_from_entries(F.collect_list(F.struct("class_id", "n"))).alias("by_class"),
        F.array(*[F.sum(F.col("n")[f]) for f in models]).alias("in_training"),
    )
    distinct = by_token.agg(*[F.count_if(F.col("in_training")[f] > 0) for f in models]).first()

    def constants(model: int) -> tuple[int, list[float | None], list[float]]:
        """Per class: log share of the training rows (none without any), and log of H + V."""
        left = [sum(n for (c, f), n in sizes.items() if c == one and f != model) for one in classes]
        shares = [math.log(n / sum(left)) if n else None for n in left]
        return model, shares, [math.log(max(1, held.get(c, [0] * (folds + 1))[model] + distinct[model])) for c in classes]

    per_model = rows.sparkSession.createDataFrame(
        [constants(f) for f in models], "model int, share array<double>, size array<double>"
    )
    model = F.coalesce("fold", F.lit(folds))
    # Token occurrences and their sums are too many to broadcast, however small the stored rows are.
    tokens = rows.select("row_id", model.alias("model"), F.explode("tokens").alias("token")).join(by_token.hint("merge"), "token")
    logs = [F.sum(F.log1p(F.coalesce(F.get(F.col("by_class")[c], F.col("model")), F.lit(0)))) for c in classes]
    sums = tokens.filter(F.get("in_training", F.col("model")) > 0).groupBy("row_id").agg(
        F.array(*logs).alias("logs"), F.count(F.lit(1)).alias("found")
    )
    score = F.transform(
        F.col("share"),
        lambda share, i: share + F.coalesce(F.get("logs", i) - F.col("found") * F.get("size", i), F.lit(0.0)),
    )
    scored = (
        rows.withColumn("model", model).join(F.broadcast(per_model), "model").join(sums.hint("merge"), "row_id", "left").withColumn("score", score)
    )
    best = F.array_position(F.transform("score", lambda s: F.coalesce(s >= F.array_max("score") - TIE, F.lit(False))), F.lit(True))
    ids = F.array(*[F.lit(c) for c in classes])
    return scored.select(*rows.columns, F.when(best > 0, F.get(ids, (best - 1).cast("int"))).cast("int").alias("predicted_id"))
