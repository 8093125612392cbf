"""A keyed Parquet table updated by upsert, one committed version per change.

Each change writes a complete new version folder ``v=<n>``; Spark's
``_SUCCESS`` marker and a note file commit it, so a job lost half-way leaves
only an uncommitted folder that readers ignore and later versions skip. A small
JSON note beside each version records which input batches it includes, so a
batch applied twice is recognised and skipped. Paths go through the Hadoop
file system API and work on any shared store Spark can write to.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath, _ = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, jpath, jvm = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def all_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of every version folder, committed or left half-written."""
    if not path_exists(spark, table):
        return []
    fs, jpath, _ = _fs(spark, table)
    return sorted(
        int(st.getPath().getName()[2:])
        for st in fs.listStatus(jpath)
        if st.isDirectory() and st.getPath().getName().startswith("v=")
    )


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers whose data and batch note are both complete."""
    if not path_exists(spark, table):
        return []
    fs, jpath, jvm = _fs(spark, table)
    versions = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            n = int(name[2:])
            if path_exists(spark, f"{table}/v={n}/_SUCCESS") and path_exists(
                spark, f"{table}/v={n}.json"
            ):
                versions.append(n)
    return sorted(versions)


def latest(spark: SparkSession, table: str) -> tuple[int, DataFrame | None, dict]:
    """(version, data, note) of the newest committed version, or (0, None, {})."""
    versions = committed_versions(spark, table)
    if not versions:
        return 0, None, {}
    n = versions[-1]
    note = json.loads(read_text_file(spark, f"{table}/v={n}.json"))
    return n, spark.read.parquet(f"{table}/v={n}"), note


def commit(spark: SparkSession, table: str, df: DataFrame, version: int, note: dict) -> DataFrame:
    """Write ``df`` as a new version after ``version`` and record its note.

    A folder left by a stopped run is never reused or removed: the new
    version takes the next free number. Returns the stored data.
    """
    existing = all_versions(spark, table)
    if existing and version <= max(existing):
        version = max(existing) + 1
    df.write.mode("errorifexists").parquet(f"{table}/v={version}")
    write_text_file(spark, f"{table}/v={version}.json", json.dumps(note))
    return spark.read.parquet(f"{table}/v={version}")


def applied_batches(note: dict) -> set[str]:
    return set(note.get("batches", []))


def _pending(
    updates: DataFrame, batch_id: str | None, source: str | None, done: set[str]
) -> tuple[DataFrame, set[str]]:
    """Rows of batches that are not ``done``, and the ids of those batches."""
    if source is None:
        return updates, {batch_id} - done
    new = {row[0] for row in updates.select(source).distinct().collect()} - done
    return updates.filter(F.col(source).isin(sorted(new))).drop(source), new


def upsert(
    spark: SparkSession,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    order: str,
    batch_id: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Merge ``updates`` into ``table``: they replace stored rows with the same keys.

    Among the updates of one key the row with the largest ``order`` wins. The
    batch is named by ``batch_id``, or row by row by the column ``source``, such
    as the file that a row came from. Batches that the latest version includes
    are not applied again, so a rerun after a stop neither loses nor duplicates
    rows, and new files in a known folder are taken up. Returns the table after
    the merge.
    """
    version, current, note = latest(spark, table)
    done = applied_batches(note)
    updates, new = _pending(updates, batch_id, source, done)
    if current is not None and not new:
        return current
    merged = updates.withColumn("_new", F.lit(1))
    if current is not None:
        merged = current.withColumn("_new", F.lit(0)).unionByName(merged)
    cols = [c for c in updates.columns if c not in keys]
    winners = merged.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct("_new", order)).alias("_w"))
    result = winners.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols])
    return commit(spark, table, result, version + 1, {"batches": sorted(done | new)})


def merge_sum(
    spark: SparkSession,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    batch_id: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Add the ``sums`` of ``updates`` into ``table`` per key, once per batch.

    Batches are named as in :func:`upsert`. With ``source`` naming each row's
    file, no file counts twice, whichever stream or checkpoint brings it.
    """
    version, current, note = latest(spark, table)
    done = applied_batches(note)
    updates, new = _pending(updates, batch_id, source, done)
    if current is not None and not new:
        return current
    merged = updates.select(*keys, *sums)
    if current is not None:
        merged = current.unionByName(merged)
    result = merged.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    return commit(spark, table, result, version + 1, {"batches": sorted(done | new)})
