"""Language identification by compression.

Each language has a dictionary of sample text. A document is compressed once
with every dictionary, and the one that gives the smallest output names its
language. When two languages come out nearly equal the document is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.llm.text_arrays import slices
from labelscope.sources.tables import read_table

#: The sample that dictionaries are made of: texts per language, characters per text.
SAMPLE_TEXTS = 128
SAMPLE_CHARS = 2000
LEVEL = 6
PIECE_BYTES = 4096
LEAST_MARGIN = 0.01
UNDETERMINED = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> str:
    """Lower-case words with single spaces between; empty without a letter.

    Signs such as a half or a Roman numeral are no letters, though they may stand in words.
    """
    words = _NOT_LETTERS.sub(" ", text or "").strip().lower()
    return words if any(map(str.isalpha, words)) else ""


def sample_texts(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, list[str]]:
    """Draw up to ``texts`` distinct texts of every language of ``labelled`` (text, lang).

    The draw follows a hash of the text, and all copies of a text count once.
    Languages with many texts are thinned by their share first, so only a few
    times the sample is ever sorted.
    """
    rows = labelled.filter("text is not null and lang is not null").select(
        "lang", F.substring("text", 1, chars).alias("text"), F.xxhash64("text").alias("draw")
    )
    counts = rows.groupBy("lang").agg(F.count_distinct("draw").alias("n"))
    share = F.pmod("draw", F.lit(1 << 30)) / (1 << 30)
    thinned = rows.join(F.broadcast(counts), "lang").filter(share * F.col("n") <= 4 * texts)
    thinned = thinned.groupBy("lang", "draw").agg(F.min("text").alias("text"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn: dict[str, list[str]] = {}
    for row in thinned.withColumn("_order", order).filter(F.col("_order") <= texts).orderBy("lang", "_order").collect():
        drawn.setdefault(row["lang"], []).append(row["text"])
    return drawn


def compressors(samples: dict[str, list[str]]) -> dict[str, zstandard.ZstdCompressor]:
    out = {}
    for language, texts in samples.items():
        content = " ".join(map(letters_only, texts)).encode() or b" "
        dictionary = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(LEVEL)
        out[language] = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
        )
    return out


def classify(text: str | None, by_language: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """The language whose dictionary compresses the whole text best, and its lead.

    Long texts are compressed in pieces of 4 KB, since a dictionary helps only
    while the text itself is short. The lead is the share by which the second
    best output is larger; equal outputs give the first name and a lead of 0.
    """
    content = letters_only(text).encode()
    if not content or not by_language:
        return UNDETERMINED, 0.0
    pieces = [content[i : i + PIECE_BYTES] for i in range(0, len(content), PIECE_BYTES)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), name) for name, c in by_language.items())
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the lead, 0 to 1) and ``accepted`` to doc_id of ``docs``.

    Languages are learned from ``labelled`` (text, lang). Predictions use only
    the text. A text that is null or has no letter is ``und`` and not accepted,
    nor is one whose lead is below 1 percent. Without any labelled text every
    document is ``und``.
    """
    samples = docs.sparkSession.sparkContext.broadcast(sample_texts(labelled))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_language = compressors(samples.value)
        for batch in slices(batches, "text"):
            found = [classify(text, by_language) for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([n for n, _ in found]), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    out = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
    return out.withColumn("accepted", (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_MARGIN))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by checksum of their id, that training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return identify(docs, docs.filter(~held_out())).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
