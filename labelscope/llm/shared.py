"""Storing intermediate tables where every executor can read them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.session import shared_dir


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it as Parquet in the cluster's shared folder.

    Later readers see the same rows even if executors are lost, and plans start
    anew from the stored files. The folder is the one ``spark.checkpoint.dir``
    names; its files are the cluster's to clean up.
    """
    path = f"{shared_dir(df.sparkSession)}/labelscope/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


FILTER_BITS = 1 << 24


def bit_filter(values: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size (2 MB) of the low 24 bits of all values of a long column.

    Tasks use it to leave out rows before a shuffle. It never misses a value;
    others pass by chance, more of them the more values there are, so a join
    must follow.
    """
    slot = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    words = values.select(F.shiftright(slot, 6).alias("word"), bit.alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out


def passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which longs the filter lets through."""
    slot = values & (FILTER_BITS - 1)
    return (bits[slot >> 6] >> (slot & 63)) & 1 == 1


FOREST_PAIRS = 1_000_000


def _hang_on_least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace up to a million pairs at a time by as few: every node with the least node that they lead to."""

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        pairs = pa.Table.from_batches(held)
        nodes, at = np.unique(np.concatenate([pairs["a"].to_numpy(), pairs["b"].to_numpy()]), return_inverse=True)
        a, b = at[: len(pairs)], at[len(pairs) :]
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], least)
            np.minimum.at(root, root[b], least)
            while (root[root] != root).any():
                root = root[root]
        hung = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch([nodes[hung], nodes[root[hung]]], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= FOREST_PAIRS:
            yield stars(held)
            held = []
    if held:
        yield stars(held)


def _shortened(pairs: DataFrame, by_node: bool) -> DataFrame:
    """Pairs of the same components, fewer where many lead from one node.

    With ``by_node`` they are dealt by their greater node, so a member of a large group comes out
    of one task and not of every task that saw the group. Adaptive execution
    splits the share of a node that has very many pairs.
    """
    if not by_node:
        return pairs.mapInArrow(_hang_on_least, "a long, b long")
    ordered = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ordered.hint("rebalance", F.col("a")).mapInArrow(_hang_on_least, "a long, b long")


def _unsettled(pairs: DataFrame) -> int:
    """Number of nodes that hang on two others, or hang on one while others hang on them."""
    ends = pairs.selectExpr("inline(array(struct(a AS node, 1 AS hangs), struct(b AS node, 0 AS hangs)))")
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.min("hangs").alias("least"))
    return nodes.filter("hangs > 1 or hangs = 1 and least = 0").count()


def components(edges: DataFrame, by_node: bool = False) -> DataFrame:
    """Connected components of (a, b) pairs of longs: (node, component), its least node.

    Each task shortens the pairs that it is dealt, then two steps hang every node's
    neighbours on its least neighbour. This repeats until each node hangs on its
    component's least one directly. Both steps only join and group pairs,
    so a node with very many neighbours is spread like any other rows. Each
    step's pairs are stored, which keeps plans short. Joins sort and merge, since
    pairs take far less room in files than as a table broadcast from the driver.
    Nodes without a pair to another node are not in the result.

    ``by_node`` suits large groups with many pairs for each node. Long chains are
    shortened faster without it, as their pairs stay side by side.
    """
    pairs = keep(_shortened(edges.filter("a <> b").select("a", "b"), by_node).distinct())
    while _unsettled(pairs):
        pairs = _shortened(pairs, by_node)
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.filter("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        hung = keep(hung)
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        joined = hung.join(least.hint("merge"), "a")
        pairs = keep(
            joined.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(least.select("a", F.col("low").alias("b"))).distinct()
        )
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
