"""BPE encoding through a table of distinct words, and decoding back.

Words repeat far more often than they appear anew, so texts are not encoded
themselves. Tasks split them into chunks with a list of distinct words each;
every distinct word of the corpus is encoded once, in the task that its hash
belongs to; the ids return to the chunks and are set in place by position.
Texts travel as word numbers and word lists, compressed, never as one row per
word.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelscope.llm.text_arrays import slices
from labelscope.llm.tokens import tokenizer_dir
from labelscope.sources.tables import read_table

CHUNK_WORDS = 2_000_000
CHUNK_DISTINCT = 400_000

_ROWS = "chunk long, bucket int, check long, payload binary, doc_ids array<long>, counts array<long>, buckets binary"
_SCHEMA = pa.schema({
    "chunk": pa.int64(), "bucket": pa.int32(), "check": pa.int64(), "payload": pa.binary(),
    "doc_ids": pa.list_(pa.int64()), "counts": pa.list_(pa.int64()), "buckets": pa.binary(),
})
#: Python takes these for white space, the vocabulary's split pattern does not.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
_ASCII_SPACE = re.compile(r"[ \t\n\r\f\v]+")


def split_words(text: str | None) -> list[str]:
    """The parts of a text between white space; each can be encoded alone."""
    if not text:
        return []
    if any(c in text for c in _SEPARATORS):
        return [w for w in _ASCII_SPACE.split(text) if w]
    return text.split()


def _packed(numbers: np.ndarray, width: int) -> bytes:
    """Small non-negative integers, compressed by byte planes."""
    planes = numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 3)


def _unpacked(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").reshape(-1).astype(np.int64)


class _Chunk:
    """Distinct words of some texts of one task and, with ``texts``, those texts as numbers into their list."""

    def __init__(self, name: int, texts: bool):
        self.name, self.texts, self.words, self.size = name, texts, {}, 0
        self.doc_ids, self.counts, self.numbers = [], [], []

    def add(self, doc_id: int, text: str | None) -> None:
        words, known = split_words(text), self.words
        for w in dict.fromkeys(words):
            known.setdefault(w, len(known))
        self.doc_ids.append(doc_id)
        self.counts.append(len(words))
        self.size += len(words)
        if self.texts:
            self.numbers.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))

    def full(self) -> bool:
        return len(self.words) >= CHUNK_DISTINCT or self.size >= CHUNK_WORDS

    def rows(self, buckets: int) -> Iterator[dict]:
        """The word lists by bucket, or else the texts as word numbers."""
        encoded = [w.encode() for w in self.words]
        place = np.fromiter((zlib.crc32(w) % buckets for w in encoded), np.int64, len(encoded))
        check = zlib.crc32(b"\n".join(encoded))
        common = {"chunk": self.name, "check": check}
        if self.texts:
            numbers = np.concatenate(self.numbers) if self.numbers else np.empty(0)
            yield common | {
                "bucket": -1, "payload": _packed(numbers, 4), "doc_ids": self.doc_ids,
                "counts": self.counts, "buckets": _packed(place, 4),
            }
            return
        order = np.argsort(place, kind="stable")
        cuts = np.flatnonzero(np.diff(place[order])) + 1
        for group in np.split(order, cuts) if len(order) else []:
            yield common | {"bucket": int(place[group[0]]), "payload": zstandard.compress(b"\n".join([encoded[i] for i in group]), 3)}


def encode(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Token ids and their decoded form of every text: (doc_id, ids, decoded).

    ``docs`` has doc_id and text; other columns are ignored. It is read twice
    and must give the same rows in the same order, as stored tables do; where it
    does not, the job fails instead of mixing up words. A null or empty text has
    no ids. ``decoded`` has the ids' vocabulary entries with a space between.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with open(os.path.join(tokenizer_dir(vocabulary_dir), "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def chunks(texts: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            name = TaskContext.get().partitionId() << 32
            chunk = _Chunk(name, texts)
            for batch in slices(batches, "text"):
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    chunk.add(doc_id, text)
                if chunk.full():
                    yield pa.RecordBatch.from_pylist(list(chunk.rows(buckets)), _SCHEMA)
                    name += 1
                    chunk = _Chunk(name, texts)
            if chunk.doc_ids:
                yield pa.RecordBatch.from_pylist(list(chunk.rows(buckets)), _SCHEMA)

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _ROWS)

    def encode_words(lists: pa.Table) -> pa.Table:
        """Encode each distinct word of a bucket once and answer every chunk's list in its order."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(vocabulary.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        found: dict[bytes, bytes] = {}
        answers = []
        for payload in lists.column("payload").to_pylist():
            words = zstandard.decompress(payload).split(b"\n")
            new = [w for w in words if w not in found]
            ids = tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
            found.update((w, array("I", e.ids).tobytes()) for w, e in zip(new, ids))
            answer = [found[w] for w in words]
            lengths = np.fromiter(map(len, answer), np.int64, len(answer)) // 4
            numbers = np.concatenate([lengths, np.frombuffer(b"".join(answer), np.uint32)])
            answers.append(len(words).to_bytes(4, "little") + _packed(numbers, 4))
        return lists.set_column(lists.schema.get_field_index("payload"), "payload", pa.array(answers, pa.binary()))

    def assemble(rows: pa.Table) -> pa.Table:
        pieces = Tokenizer.from_str(vocabulary.value)
        pieces = [pieces.id_to_token(i) for i in range(pieces.get_vocab_size())]
        rows = sorted(rows.to_pylist(), key=lambda r: r["bucket"])
        texts, answers = rows[0], rows[1:]
        if texts["bucket"] != -1 or any(a["check"] != texts["check"] for a in answers):
            raise ValueError("the documents changed between two readings; store them first")
        lengths, ids = [], []
        for answer in answers:
            count, numbers = int.from_bytes(answer["payload"][:4], "little"), _unpacked(answer["payload"][4:], 4)
            lengths.append(numbers[:count])
            ids.append(numbers[count:])
        by_bucket = np.argsort(_unpacked(texts["buckets"], 4), kind="stable")
        lengths, ids = (np.concatenate([np.empty(0, np.int64), *x]) for x in (lengths, ids))
        starts = np.concatenate([[0], np.cumsum(lengths)])
        start, length = np.empty(len(by_bucket), np.int64), np.empty(len(by_bucket), np.int64)
        start[by_bucket], length[by_bucket] = starts[:-1], lengths
        names = np.array(pieces, object)[ids].tolist()
        decoded = [" ".join(names[a : a + n]) for a, n in zip(start.tolist(), length.tolist())]
        numbers, at, out = _unpacked(texts["payload"], 4), 0, []
        for doc_id, count in zip(texts["doc_ids"], texts["counts"]):
            words = numbers[at : at + count]
            at += count
            sizes = length[words]
            ends = np.cumsum(sizes)
            places = np.repeat(start[words] - ends + sizes, sizes) + np.arange(ends[-1] if count else 0)
            out.append((doc_id, ids[places].astype(np.int32), " ".join(filter(None, map(decoded.__getitem__, words.tolist())))))
        doc_ids, id_lists, texts_out = zip(*out)
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in id_lists])]).astype(np.int32)
        return pa.table({
            "doc_id": pa.array(doc_ids, pa.int64()),
            "ids": pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(id_lists))),
            "decoded": pa.array(texts_out, pa.string()),
        })

    answered = chunks(texts=False).groupBy("bucket").applyInArrow(encode_words, _ROWS)
    return chunks(texts=True).unionByName(answered).groupBy("chunk").applyInArrow(assemble, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and decoded texts."""
    return encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
