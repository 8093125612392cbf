"""Fingerprint documents, and tell from fingerprints how much two texts share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from labelscope.llm.prefix_hashes import PrefixHashes
from labelscope.llm.text_arrays import slices
from labelscope.sources.tables import read_table

LEAST_LONG = -(2**63)


def fingerprint(rows: DataFrame, text: str, others: Sequence[str] = ()) -> DataFrame:
    """Replace text columns by their fingerprints and by how ``text`` compares with each of ``others``.

    ``near_<other>`` is the likeness of the two fingerprints, 0 to 1, and
    ``shared_<other>`` the exact number of code points that both texts begin
    with. A null text counts as empty. All other columns stay; a column that
    has one of the new names is an error.
    """
    texts = [text, *others]
    added = [StructField(f"{name}_fingerprint", StringType()) for name in texts]
    added += [StructField(f"near_{name}", DoubleType()) for name in others]
    added += [StructField(f"shared_{name}", LongType()) for name in others]
    kept = [field for field in rows.schema.fields if field.name not in texts]
    if clash := {f.name for f in kept} & {f.name for f in added}:
        raise ValueError(f"columns exist already: {sorted(clash)}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = []
            for row in zip(*(batch.column(name).to_pylist() for name in texts)):
                first, *rest = (PrefixHashes(value or "") for value in row)
                found.append(
                    [str(first.fingerprint), *(str(r.fingerprint) for r in rest)]
                    + [first.fingerprint.likeness(r.fingerprint) for r in rest]
                    + [first.agree_from(0, r, 0) for r in rest]
                )
            columns = [batch.column(f.name) for f in kept] + [pa.array(c) for c in zip(*found)]
            yield pa.record_batch(columns, [f.name for f in kept + added])

    return rows.mapInArrow(run, StructType(kept + added))


def with_following_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the document with the next higher doc_id; the first follows the last.

    ``docs`` has doc_id and text; other columns are dropped. Documents without
    an id come first, and equal ids stand in the order of their texts. The
    documents are dealt into ranges of ids, one task each. The first document of
    every range also goes to the range before it, so each range can be read
    alone, row by row.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(LEAST_LONG)).alias("at"))
    parts = docs.rdd.getNumPartitions()
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts = rows.select(F.percentile_approx("at", shares, max(10_000, 10 * parts))).first()[0]
    if cuts is None:
        return rows.select("doc_id", "text", F.col("text").alias("next_text"))

    def placed_after(bounds: np.ndarray):
        return F.pandas_udf(lambda ids: pd.Series(np.searchsorted(bounds, ids.to_numpy(), "right")), "int")

    ranges = rows.select("at", placed_after(np.unique(cuts))("at").alias("range")).groupBy("range").agg(F.min("at").alias("first"))
    firsts = np.array(sorted(r["first"] for r in ranges.collect()), np.int64)
    is_first = F.pandas_udf(lambda ids: ids.isin(firsts), "boolean")
    dealt = rows.withColumns({"range": placed_after(firsts)("at") - 1, "first": is_first("at")})
    own = F.struct("range", F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(len(firsts))).alias("range"), F.lit(True).alias("guest"))
    places = F.when(F.col("first"), F.array(own, before)).otherwise(F.array(own))
    dealt = dealt.select("doc_id", "text", "at", F.inline(places))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, done = None, False
        for batch in slices(batches, "text"):
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            guests = batch.column("guest").to_pylist()
            out = []
            for doc, text, guest in zip(ids, texts, guests):
                if waiting and not done:
                    out.append((*waiting, text))
                done, waiting = guest, (doc, text)
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.string()))], ["doc_id", "text", "next_text"])

    ordered = dealt.repartitionById(len(firsts), F.col("range")).sortWithinPartitions("guest", "at", "text")
    return ordered.select("doc_id", "text", "guest").mapInArrow(follow, "doc_id long, text string, next_text string")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how near the two and the next document are.

    The edit replaces the last quarter of a text by as much of the beginning of the next document.
    """
    pairs = with_following_text(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("next_text", F.lit("")).alias("next")
    )
    pairs = pairs.withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.call_function("div", F.col("n_chars"), F.lit(4)).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next", F.lit(1), cut))
    rows = pairs.withColumn("edited", edited).withColumn("edited_sha256", F.sha2("edited", 256))
    return fingerprint(rows, "text", ["edited", "next"]).select(
        "doc_id", "n_chars", "edited_sha256",
        F.col("text_fingerprint").alias("fingerprint"), "edited_fingerprint", "near_edited", "near_next", "shared_edited",
    )
