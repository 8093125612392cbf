"""The corpus pipeline on a small table: what goes, what stays, and whether the sequences hold whole texts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_keep_clean_texts_and_drop_the_others(spark, sf001, tmp_path):
    """The added rows are made up for this test: copies, noise, an empty and a missing text, extra columns."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumns({"kept": F.lit("x"), "bucket": F.lit(1)})
    good = docs.filter("lang = 'en' AND n_chars BETWEEN 800 AND 3000").orderBy("doc_id").first()
    text = lambda value: F.lit(value).cast("string")
    copies = docs.filter(F.col("doc_id") == good.doc_id)
    added = [
        copies.withColumn("doc_id", F.lit(10_000_001).cast("long")),
        copies.withColumns({"doc_id": F.lit(10_000_002).cast("long"), "text": F.concat("text", text(" end"))}),
        copies.withColumns({"doc_id": F.lit(10_000_003).cast("long"), "text": text("#$ %&| <<>> " * 60)}),
        copies.withColumns({"doc_id": F.lit(10_000_004).cast("long"), "text": text("")}),
        copies.withColumns({"doc_id": F.lit(10_000_005).cast("long"), "text": text(None), "lang": text(None)}),
    ]
    for part in added:
        docs = docs.unionByName(part)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()

    pieces: dict[int, list] = {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
    assert not set(pieces) & set(range(10_000_001, 10_000_006))
    texts = {r.doc_id: r.text for r in docs.collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc in list(pieces)[::10]:
        ids = [i for _, part in sorted(pieces[doc]) for i in part]
        assert ids == tokenizer.encode(texts[doc], add_special_tokens=False).ids + [0]

    labels = spark.read.parquet(f"{sf001}/labels.parquet").collect()
    junk = [r.doc_id for r in labels if r.quality == 0]
    assert sum(d in pieces for d in junk) < 0.2 * len(junk)
    distinct = {}
    for r in labels:
        if r.quality == 1:
            distinct.setdefault(texts[r.doc_id], r.doc_id)
    assert sum(d in pieces for d in distinct.values()) > 0.6 * len(distinct)


def test_empty_table(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/documents.parquet").filter("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
