"""Exact nearest vectors by inner product for a query set, over all stored vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.llm.cover_tree import CoverTree, search
from labelscope.llm.shared import keep
from labelscope.sources.tables import read_table

DATA_BLOCK = 8192
QUERY_BLOCK = 2048


def _trees(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """One cover tree per block of about ``size`` vectors: (block, tree), and the number of blocks."""
    blocks = -(-vectors.count() // size) or 1

    def build(rows: pa.Table) -> pa.Table:
        lists = rows.column("vector").to_pylist()
        points = np.zeros((len(lists), max(1, *map(len, lists), 1)), np.int64)
        for i, components in enumerate(lists):
            points[i, : len(components)] = components
        tree = CoverTree.build(rows.column("id").to_numpy(), points)
        return pa.table({"block": rows.column("block")[:1], "tree": pa.array([tree.to_bytes()], pa.binary())})

    placed = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return keep(placed.groupBy("block").applyInArrow(build, "block long, tree binary")), blocks


def top_inner_products(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest integer inner products of each query with ``data``, itself left out.

    Both have ``id`` (long, unique) and ``vector`` (array of long without nulls;
    shorter ones count as padded with zeros). Returns query_id, rank from 1,
    vec_id and score; ties go to the smaller id. With fewer than ``k`` others
    all are returned; without data, nothing. Every block of data vectors meets
    every block of queries once, two trees to a task.
    """
    query_trees, query_blocks = _trees(queries, QUERY_BLOCK)
    data_trees, data_blocks = _trees(data, DATA_BLOCK)
    every: Callable = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = query_trees.withColumnRenamed("block", "query_block").withColumn("block", every(data_blocks))
    right = data_trees.withColumn("query_block", every(query_blocks))

    def best(one: pa.Table, two: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if one.num_rows and two.num_rows:
            tree = CoverTree.from_bytes(one.column("tree")[0].as_py())
            other = CoverTree.from_bytes(two.column("tree")[0].as_py())
            width = max(tree.points.shape[1], other.points.shape[1])
            for t in (tree, other):
                t.points, t.centre = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (t.points, t.centre))
            ids, scores = search(tree, other, k)
            real = scores > np.iinfo(np.int64).min
            out = {"query_id": np.repeat(tree.ids, k)[real.ravel()], "vec_id": ids[real], "score": scores[real]}
        return pa.table({n: pa.array(v, pa.int64()) for n, v in out.items()})

    keys = ["query_block", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most like each fiftieth embedding, in steps of 1/256 per component.

    Vectors that are null or have a null, infinite or NaN component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").filter(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("id") % 50 == 0), vectors, 5)
