"""Prepare a document table for training: quality, language, near copies, packing.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept. Its result is stored as Parquet and read again, so a lost
executor costs at most the stage that was running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from labelscope.llm.language import held_out, identify
from labelscope.llm.packing import pack
from labelscope.llm.quality import judge
from labelscope.llm.set_join import link_documents
from labelscope.session import shared_dir
from labelscope.sources.tables import read_table


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select("doc_id").hint("merge"), "doc_id", "left_semi").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their language's perplexity band."""
    return _only(docs, judge(docs).filter("kept"))


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return _only(docs, identify(docs, docs.filter(~held_out())).filter("accepted"))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 percent of its five-word shingles."""
    return _only(docs, link_documents(docs).filter("doc_id = component_id"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the remaining documents into token sequences of power-of-two length."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language id", language_id),
    ("near copies", near_copies),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir`` and return the sequences."""
    folder = f"{shared_dir(spark)}/labelscope/pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
