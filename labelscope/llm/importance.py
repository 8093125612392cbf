"""Draw the documents that look most like a target collection.

Words and word pairs are hashed into buckets. The corpus and the target give
each bucket a gain, the log ratio of its shares in the two; a document's weight
is the mean gain of its features. Adding Gumbel noise to the weights and taking
the highest sums draws documents without replacement, each in proportion to
the exponential of its weight.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm.shared import keep
from labelscope.llm.sharding import numbered
from labelscope.llm.text_arrays import slices
from labelscope.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 2
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
PIECE_BYTES = 1 << 20

#: Lower-cases A-Z and blanks every other ASCII byte that is no letter or digit.
_CLEAN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def feature_hashes(text: bytes, longest: int = LONGEST_RUN) -> Iterator[tuple[int, list[int]]]:
    """CRC-32 of every run of 1 to ``longest`` words, as (length of the run, hashes).

    ``text`` is UTF-8. A run's hash goes on from that of the run without its
    last word, so no joined text is built. Long texts are split a megabyte at
    a time, with the last words carried over.
    """
    clean = text.translate(_CLEAN)
    start, carried = 0, []
    while start < len(clean):
        end = clean.find(b" ", start + PIECE_BYTES)
        end = len(clean) if end < 0 else end
        words = carried + clean[start:end].split()
        hashes = list(map(crc32, words))
        yield 1, hashes[len(carried) :]
        for more in range(1, longest):
            hashes = list(map(crc32, words[more:], map(crc32, repeat(b" "), hashes)))
            yield more + 1, hashes[max(0, len(carried) - more) :]
        carried = words[max(0, len(words) - longest + 1) :]
        start = end


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in slices(batches, "text"):
        yield batch, [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How many features of all ``texts`` fall into each bucket.

    Tasks count first, so each sends at most one row per bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for _, found in _texts(batches):
            for text in found:
                for _, hashes in feature_hashes(text):
                    total.update((np.array(hashes, np.int64) % buckets).tolist())
        yield pa.record_batch([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    known = {r["bucket"]: r["n"] for r in rows}
    return [known.get(b, 0) for b in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandfold log ratio of each bucket's share in the target and in the corpus, one added to every count."""
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    ratios = (((t + 1) * all_corpus) / ((s + 1) * all_target) for s, t in zip(corpus, target))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def gumbel(doc_id: int | None, seed: int) -> int:
    """Thousandfold Gumbel noise that depends on the document's id and the seed only."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    draw = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Weight, score and rank of each document of ``docs`` (doc_id, text), one row per row.

    Of the documents with ``least_words`` words or more, ``percent`` percent
    are drawn: those with the highest scores, ties to the smaller doc_id. Their
    ranks count from 1; all others have none. A null text has no words, and a
    text without words has weight 0. Repeated ids get ranks of their own. With
    an empty ``target`` every bucket counts as equally frequent there. Other
    columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts):
                words = features = total = 0
                for length, hashes in feature_hashes(text):
                    words += len(hashes) if length == 1 else 0
                    features += len(hashes)
                    total += int(shared.value[np.array(hashes, np.int64) % BUCKETS].sum())
                weight = total // features if features else 0
                rows.append((doc, words, features, weight, weight + gumbel(doc, seed)))
            names = ["doc_id", "n_words", "n_features", "weight", "score"]
            yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)], names)

    schema = "doc_id long, n_words long, n_features long, weight long, score long"
    weighed = keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, schema))
    enough = F.col("n_words") >= least_words
    drawn = weighed.filter(enough).count() * percent // 100
    order = F.struct((~enough).alias("short"), (-F.col("score")).alias("score"), "doc_id")
    ranked = numbered(weighed.withColumn("_order", order), "_order", "_number")
    rank = F.when(F.col("_number") < drawn, F.col("_number") + 1)
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", rank.cast("long").alias("rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("n_words")
