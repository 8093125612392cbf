"""Never-decreasing fits of a 0/1 outcome to a score, one per held-out fold.

The fit that minimises the squared error is a step function: neighbouring
scores are pooled as long as a lower one has the larger share of positives.
Pooling parts of the score range first does not change the result. So tasks
pool their own range of scores, and only the steps left are gathered per model
and fold. Steps of n outcomes have different slopes between whole numbers, so
there are at most about n^(2/3) of them, and mostly far fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.operators.prefix import running_totals
from labelscope.session import shared_dir


def pool(low: np.ndarray, n: np.ndarray, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Steps (lowest score, rows, positives) with rising shares, from such parts in score order."""
    while len(low) > 1:
        rises = np.concatenate([[True], pos[:-1] * n[1:] < pos[1:] * n[:-1]])
        starts = np.flatnonzero(rises)
        if len(starts) == len(low):
            return low, n, pos
        worthwhile = len(starts) < 0.9 * len(low)
        low, n, pos = low[starts], np.add.reduceat(n, starts), np.add.reduceat(pos, starts)
        if not worthwhile:
            break
    # Few neighbours are left to pool: a single walk ends what passes would do one by one.
    steps: list[tuple[float, int, int]] = []
    for score, rows, hits in zip(low.tolist(), n.tolist(), pos.tolist()):
        while steps and steps[-1][2] * rows >= hits * steps[-1][1]:
            score, more, found = steps.pop()
            rows, hits = rows + more, hits + found
        steps.append((score, rows, hits))
    columns = list(zip(*steps)) or [(), (), ()]
    return np.array(columns[0], float), np.array(columns[1], np.int64), np.array(columns[2], np.int64)


def _pool_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool each (model, held_out) run of a task's sorted rows."""

    def table(key: tuple[str, int], steps: tuple[np.ndarray, ...]) -> pd.DataFrame:
        return pd.DataFrame({"model": key[0], "held_out": key[1], "score": steps[0], "n": steps[1], "pos": steps[2]})

    key, steps = None, None
    for batch in batches:
        for now, rows in batch.groupby(["model", "held_out"], sort=False):
            part = tuple(rows[c].to_numpy() for c in ("score", "n", "pos"))
            if now == key:
                part = tuple(np.concatenate(both) for both in zip(steps, part))
            elif key is not None:
                yield table(key, steps)
            key, steps = now, pool(*part)
    if key is not None:
        yield table(key, steps)


def _number_steps(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("score")
    low, n, pos = pool(*(rows[c].to_numpy() for c in ("score", "n", "pos")))
    return pd.DataFrame({
        "model": rows["model"].iloc[0], "fold": rows["held_out"].iloc[0],
        "step": np.arange(1, len(low) + 1), "score": low, "probability": pos / n,
    })


def out_of_fold_probability(rows: DataFrame) -> DataFrame:
    """Add ``probability``: the share of positives expected at a row's score, learned from other folds.

    ``rows`` has non-null ``model``, ``fold`` (int), ``score`` (double, not NaN)
    and ``positive`` (boolean). A row gets the fit's value at the largest
    training score not above its own, or at the smallest if all are above.
    Models with a single fold have no training rows and get null.
    """
    counts = rows.groupBy("model", "score", "fold").agg(F.count(F.lit(1)).alias("n"), F.count_if("positive").alias("pos"))
    folds = rows.groupBy("model").agg(F.collect_set("fold").alias("folds"))
    others = F.explode(F.array_remove("folds", F.col("fold"))).alias("held_out")
    training = (
        counts.join(folds, "model").repartitionByRange("model", "score")
        .select("model", others, "score", "n", "pos")
        .groupBy("model", "held_out", "score").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
        .sortWithinPartitions("model", "held_out", "score")
    )
    pooled = training.mapInPandas(_pool_ranges, "model string, held_out int, score double, n long, pos long")
    steps = pooled.groupBy("model", "held_out").applyInPandas(
        _number_steps, "model string, fold int, step long, score double, probability double"
    )
    shared_dir(rows.sparkSession)
    steps = steps.checkpoint()

    # The number of steps that begin at or below a score names the step it is on.
    key = ["model", "fold", "score"]
    begins = rows.select(*key, F.lit(0).alias("begins")).unionByName(steps.select(*key, F.lit(1).alias("begins")))
    reached = running_totals(begins.groupBy(*key).agg(F.sum("begins").alias("begins")), "score", {"reached": "begins"}, by=["model", "fold"], inclusive=True)
    found = reached.withColumn("step", F.greatest("reached", F.lit(1))).join(steps.drop("score"), ["model", "fold", "step"])
    return rows.join(found.select(*key, "probability"), key, "left")
