"""Prepare training text: from raw documents to token ids.

Each stage takes (spark, docs, folder) and returns the documents that go on;
``folder`` holds the labels and benchmark tables.  Stages are written to
shared storage and read back, so each one works on what its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.bpe import encode_documents
from placeflow.llm.decontamination import drop_contaminated
from placeflow.llm.document_join import drop_similar
from placeflow.llm.line_dedup import dedup_lines
from placeflow.llm.quality import drop_low_quality
from placeflow.llm.shared import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, read_table(spark, folder, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one holds already; a text may end up empty."""
    return dedup_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def without_similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_similar(docs, percent=80, width=5)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's text as token ids."""
    return encode_documents(docs).select("doc_id", "source", "lang", "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", without_similar_documents),
    ("benchmark decontamination", without_benchmark_items),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '-')}")
    return docs
