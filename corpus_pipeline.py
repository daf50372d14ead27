"""From raw documents to a training mixture: the stages, and a run of them all.

Each stage takes the rows that the one before kept, and its decisions hold:
rejected, repeated and leaked documents are gone, secrets are replaced, and the
last stage returns the mixed text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import decontamination, jaccard_join, mixing, perplexity, secret_scan
from shoptrail.session import materialize


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like those labelled good in their language."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").filter("quality = 1")
    return perplexity.keep_fluent(docs, trusted)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return jaccard_join.keep_one(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.remove_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by their kind."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: blocks of text drawn by source weight, in shards."""
    return mixing.mixture(docs)


STAGES = [
    ("quality", keep_fluent),
    ("near_copies", drop_copies),
    ("benchmark_leaks", drop_leaks),
    ("secrets", hide_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
