"""Reproducible shuffle of a corpus into equal shards by a keyed permutation.

Rows are numbered 0 to n - 1 in the order of their key. A Feistel network
permutes these numbers; the result's remainder is the shard and its quotient
the slot. Anyone who knows the row number, n and the seed can compute where a
row lies, and no shuffle of the texts takes place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.llm.shared import keep
from labelscope.sources.tables import read_table

ROUNDS = 6
MAX_WALK = 64


def permuted(number: Column, n: int, seed: int) -> Column:
    """Place of ``number`` (0 to n - 1) in a pseudo-random permutation of 0 to n - 1.

    The network works on pairs (left, right) with left < a and right < b,
    where a * b is the smallest such product of two near-equal factors that
    holds n. Fewer than a numbers lie beyond n; a number that lands there is
    permuted again until it falls below n. Such a walk visits each outside
    number at most once, so up to 64 of them need no more steps than that;
    with more (n over 4,000) 64 steps in a row outside have a chance below
    64 ** -64, and then the job fails instead of returning a wrong place.
    """
    a = max(1, math.isqrt(max(n - 1, 0)) + 1)
    b = max(1, -(-n // a))

    def once(x: Column) -> Column:
        left, right = F.call_function("div", x, F.lit(b)), x % F.lit(b)
        for i in range(ROUNDS):
            if i % 2 == 0:
                left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed * ROUNDS + i)), F.lit(a)), F.lit(a))
            else:
                right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed * ROUNDS + i)), F.lit(b)), F.lit(b))
        return left * F.lit(b) + right

    steps = min(a * b - n, MAX_WALK)
    place = once(number)
    if steps:
        walk = F.sequence(F.lit(1), F.lit(steps))
        place = F.aggregate(walk, place, lambda x, _: F.when(x < n, x).otherwise(once(x)))
    return F.when(place < n, place).otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("long"))


def numbered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add gapless row numbers from 0 in the order of ``key``, which must be unique.

    The rows are cut into ranges of the key and stored once; each range then
    numbers its own rows and adds the number of rows in the ranges before it.
    Only one count per range meets in one task.
    """
    parts = keep(rows.repartitionByRange(F.col(key)).withColumn("_range", F.spark_partition_id()))
    sizes = parts.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    return (
        parts.withColumn("_within", within)
        .join(starts, "_range")
        .withColumn(name, F.col("_start") + F.col("_within") - 1)
        .drop("_range", "_within", "_start")
    )


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 1) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows; shard sizes differ by at most one.

    ``rows`` should hold the key and what must travel with it, not whole texts.
    The key is unique; should a key repeat, its rows get different places. An
    empty table stays empty. Slots of a shard have no gaps.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    out = numbered(rows, key, "_number")
    place = permuted(F.col("_number"), rows.count(), seed)
    return (
        out.withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.call_function("div", F.col("_place"), F.lit(shards)))
        .drop("_number", "_place")
    )


def shuffled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight and slot, with its size and checksum.

    A null text has size 1 and no checksum.
    """
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
    )
    return shuffle_into_shards(rows, "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
