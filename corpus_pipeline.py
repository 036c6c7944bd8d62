"""Preparation of the documents for training: filter, deduplicate, decontaminate, mix and shard.

Each stage reads what its predecessor wrote, so the loss of an executor costs at
most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.llm.decontamination import drop_leaks
from tidemill.llm.mixing import mixed_documents
from tidemill.llm.near_duplicates import drop_near_duplicates
from tidemill.llm.sharding import shard_rows
from tidemill.llm.store import keep_result
from tidemill.llm.toxicity import drop_toxic
from tidemill.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; it learns from the labels of the same folder."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 per cent of its five-word shingles."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without items of the benchmark in the same folder."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target mix; a source that falls short gives documents more than once."""
    return mixed_documents(docs).drop("epoch")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in a reproducible shuffle over the shards."""
    return shard_rows(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep_result(lambda: stage(spark, docs, sf_dir), name)
    return docs
