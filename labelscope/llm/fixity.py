"""Fixity audit of archive replicas with Merkle trees over record ranges.

Every replica lists its records by archive file and byte offset. A leaf is the
hash of a fixed range of offsets with all records that start in it; sixteen
neighbours make a parent, up to one root per file. Equal roots prove a file
sound. Where roots differ, only the children of differing nodes are compared,
level by level, until the damaged ranges and then their records are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscope.llm.shared import keep

RANGE_BYTES = 1 << 18
FAN_OUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """Reduce records (file, offset, record_id, payload) to hashes of their content.

    A null payload differs from an empty one. Extra columns are dropped.
    """
    payload = F.coalesce(F.sha2(F.col("payload").cast("binary"), 256), F.lit("missing"))
    return records.select("file", "offset", "record_id", payload.alias("hash"))


def _combined(position: Column) -> Column:
    """Hash of a group's hashes in the order of their positions; repeats count."""
    ordered = F.array_sort(F.collect_list(F.struct(position.alias("at"), F.col("hash").alias("hash"))))
    return F.sha2(F.concat_ws("|", F.transform(ordered, lambda x: F.concat_ws(":", x["at"].cast("string"), x["hash"]))), 256)


def merkle_tree(hashes: DataFrame, levels: int, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """All nodes (level, file, node, hash) of every file's tree; the root's level is ``levels``.

    A leaf gathers the records that start in one range of offsets, a parent at
    most ``fan_out`` nodes, so no task holds a whole file.
    """
    leaf = hashes.withColumn("node", F.floor(F.col("offset") / range_bytes))
    position = F.concat_ws("/", F.lpad(F.col("offset").cast("string"), 20, "0"), F.col("record_id").cast("string"))
    level = leaf.groupBy("file", "node").agg(_combined(position).alias("hash"))
    nodes = level.withColumn("level", F.lit(0))
    for height in range(1, levels + 1):
        level = level.groupBy("file", F.floor(F.col("node") / fan_out).alias("parent")).agg(
            _combined(F.lpad(F.col("node").cast("string"), 20, "0")).alias("hash")
        ).withColumnRenamed("parent", "node")
        nodes = nodes.unionByName(level.withColumn("level", F.lit(height)))
    return nodes.select("level", "file", "node", "hash")


def audit(first: DataFrame, second: DataFrame, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """Compare two replicas; return one row per record that differs between them.

    Columns: file, offset, record_id, ``problem`` (``changed``, ``missing`` in
    the second replica, ``extra`` there) and both hashes. Equal replicas, empty
    ones included, give no rows. Records repeated at one offset with one id are
    compared as a group: equal multisets are sound. Null offsets or files are
    not archive positions and raise an error.
    """
    for side in (first, second):
        if side.filter(F.col("file").isNull() | F.col("offset").isNull()).limit(1).count():
            raise ValueError("a record has no file or offset")
    sides = [keep(record_hashes(x)) for x in (first, second)]
    end = max(x.agg(F.max("offset")).first()[0] or 0 for x in sides)
    levels, span = 0, end // range_bytes
    while span:
        levels, span = levels + 1, span // fan_out
    one, two = (keep(merkle_tree(x, levels, range_bytes, fan_out)) for x in sides)

    def differing(level: int, parents: DataFrame | None) -> DataFrame:
        a, b = (x.filter(F.col("level") == level).drop("level") for x in (one, two))
        if parents is not None:
            under = parents.select("file", F.col("node").alias("parent"))
            a, b = (
                x.withColumn("parent", F.floor(F.col("node") / fan_out)).join(under, ["file", "parent"], "left_semi").drop("parent")
                for x in (a, b)
            )
        b = b.withColumnRenamed("hash", "other")
        return a.join(b, ["file", "node"], "full").filter(~F.col("hash").eqNullSafe(F.col("other"))).select("file", "node")

    damaged = differing(levels, None)
    for level in reversed(range(levels)):
        damaged = differing(level, damaged)
    damaged = keep(damaged)
    rows = []
    for side, name in zip(sides, ("first_hash", "second_hash")):
        inside = side.withColumn("node", F.floor(F.col("offset") / range_bytes)).join(damaged, ["file", "node"], "left_semi")
        rows.append(inside.groupBy("file", "offset", "record_id").agg(F.concat_ws(",", F.sort_array(F.collect_list("hash"))).alias(name)))
    problem = F.when(F.col("second_hash").isNull(), "missing").when(F.col("first_hash").isNull(), "extra").otherwise("changed")
    both = rows[0].withColumn("_id", F.to_json(F.struct("record_id"))).join(
        rows[1].withColumn("_id", F.to_json(F.struct("record_id"))).withColumnRenamed("record_id", "_other_id"), ["file", "offset", "_id"], "full"
    )
    return both.filter(~F.col("first_hash").eqNullSafe(F.col("second_hash"))).select(
        "file", "offset", F.coalesce("record_id", "_other_id").alias("record_id"), problem.alias("problem"), "first_hash", "second_hash"
    )
