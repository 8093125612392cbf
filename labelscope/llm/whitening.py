"""Whiten embeddings: centred, uncorrelated components of unit variance.

The covariance is summed in Spark tasks, a matrix of the vectors' width each;
only such matrices reach the driver, which finds the leading components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm.shared import keep
from labelscope.llm.spectrum import Spectrum
from labelscope.sources.tables import read_table

COMPONENTS = 16
STEPS = 64
ORIGIN = 1_000_000


def whole_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``x``, the vector in steps of 1/64 from an origin of a million.

    Rows whose vector is null or has a null, infinite or NaN entry are left
    out. Vectors shorter than the longest count as padded with zeros.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = table.filter(F.col(vector).isNotNull() & finite).select(key, F.col(vector).cast("array<double>").alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    padded = F.concat("x", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("x")))
    return rows.select(key, F.transform(padded, lambda c: F.floor(STEPS * c) + ORIGIN).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Column ``x`` as a matrix with a row per vector."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sum_rows(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all batches of the matrix that ``rows_of`` makes of each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(rows_of(_matrix(b)) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "part"])

    parts = vectors.select("x").mapInArrow(add, f"i int, part array<{kind}>").select("i", F.posexplode("part").alias("j", "part"))
    sums = parts.groupBy("i", "j").agg(F.sum("part").alias("total")).toPandas()
    return sums.pivot(index="i", columns="j", values="total").to_numpy()


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the ``n`` vectors, or of their projections on the columns of ``basis``."""

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean if basis is None else (x - mean) @ basis
        return centred.T @ centred

    return _sum_rows(vectors, products, "double") / n


def whiten(vectors: DataFrame, key: str, components: int = COMPONENTS) -> DataFrame:
    """The leading whitened components of each vector: one row per vector and component.

    ``vectors`` has ``key`` (a long) and ``x`` (longs, all of one length); see
    ``whole_vectors``. Mean and covariance are taken over the distinct vectors,
    so copies do not count; they are stored once. Components are numbered from 1
    by falling variance; directions without variance have none, so a table
    with fewer than two distinct vectors gives no rows. ``deviation`` is the
    squared distance to the mean times the squared number of distinct vectors,
    exact; a distance too large for a long is an error. ``identity_error`` says how far the
    covariance of the whitened vectors, measured over the data, is from the identity.
    """
    fit = keep(vectors.select("x").distinct())
    n = fit.count()
    schema = f"{key} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    empty = vectors.sparkSession.createDataFrame([], schema)
    if n < 2 or not len(fit.first()["x"]):
        return empty
    totals = _sum_rows(fit, lambda x: x.sum(0, keepdims=True), "long")[0]
    mean = totals / n
    spread = covariance(fit, n, mean)
    values, directions = Spectrum(spread).leading(components)
    basis = directions.T / np.sqrt(values)
    error = float(np.abs(covariance(fit, n, mean, basis) - np.eye(len(values))).max())
    explained = values / np.trace(spread)
    shared = vectors.sparkSession.sparkContext.broadcast((basis, mean, totals, explained))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis, mean, totals, explained = shared.value
        count = len(explained)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            if (((x - mean) ** 2).sum(1) * float(n) ** 2).max() >= 2**63:
                raise OverflowError("a deviation does not fit into a long")
            deviation = ((n * x - totals) ** 2).sum(1)
            yield pa.record_batch(
                [
                    batch.column(key).take(pa.array(np.repeat(np.arange(len(x)), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * count, n)),
                    pa.array(np.repeat(deviation, count)),
                    pa.array(((x - mean) @ basis).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(x) * count, error)),
                ],
                [part.split()[0] for part in schema.split(", ")],
            )

    return vectors.select(F.col(key).cast("long"), "x").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen leading whitened components of every embedding."""
    return whiten(whole_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"), "vec_id")
