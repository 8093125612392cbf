"""Cut documents into sequences of power-of-two length for training.

A document of n tokens becomes as many full sequences as fit and then one
sequence for each binary digit of the rest, longest first: 2,500 tokens give
1024, 1024, 256, 128, 64 and 4. No sequence holds two documents and none needs
padding. Batches are drawn from sequences of one length (one bucket).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm.text_arrays import slices
from labelscope.llm.tokens import ByteBpe, tokenizer_dir
from labelscope.sources.tables import read_table

LONGEST = 1024
END_OF_DOCUMENT = 0

_COLUMNS = {
    "doc_id": pa.int64(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.list_(pa.int32()),
    "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(),
}
_SCHEMA = "doc_id long, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long"


def binary_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Lengths of the pieces of a document with so many tokens, in order."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, vocabulary_dir: str | None = None, longest: int = LONGEST, with_ids: bool = True) -> DataFrame:
    """Return one row per sequence: its document, place, token ids and bucket.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is the end-of-document token alone. ``longest`` must be a power
    of two. Repeated documents are packed once each. Documents are cut where
    they lie: no row is shuffled, and ``sequence_id`` is unique, not gapless.
    Without ``with_ids`` the ids are null, for jobs that need only the cuts.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(os.path.join(tokenizer_dir(vocabulary_dir), "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks.value)
        for batch in slices(batches, "text"):
            parts, rows = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = (bpe.encode(text) if text else b"") + end
                parts.append(ids)
                total, start = len(ids) // 4, 0
                for length in binary_lengths(total, longest):
                    rows.append((doc, start, length, zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)]), total))
                    start += length
            doc, start, length, crc, total = (list(c) for c in zip(*rows))
            ids = pa.nulls(len(doc), _COLUMNS["ids"])
            if with_ids:
                bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(parts), "<i4")))
            columns = {"doc_id": doc, "start": start, "length": length, "ids": ids, "ids_crc32": crc, "doc_tokens": total}
            yield pa.record_batch([c if c is ids else pa.array(c, _COLUMNS[n]) for n, c in columns.items()], schema=pa.schema(_COLUMNS))

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _SCHEMA)
    return pieces.withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "bucket": F.log2("length").cast("int")}
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences as Parquet with one folder per bucket, to draw batches from."""
    packed.write.partitionBy("bucket").parquet(path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sequence of the documents table, with a checksum in place of its ids."""
    return pack(read_table(spark, data_dir, "documents"), with_ids=False).drop("ids")
