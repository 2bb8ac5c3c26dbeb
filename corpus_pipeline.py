"""Prepare a document corpus for training a language model.

Five stages, each working on all that the one before kept: reject poor texts,
keep one of each group of near-duplicates, drop documents that hold benchmark
items, remove credentials, and pack the rest into token sequences.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm import benchmarks, credentials, packing, quality, queries, simhash
from bazaarlens.llm.storage import saved_at
from bazaarlens.session import fresh_path, temporary_tables


def reject_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.apply_policy(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return benchmarks.without_benchmarks(docs, queries.table(spark, data_dir, "benchmark"))


def remove_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces credentials in the texts; ``n_chars`` follows the new text."""
    clean = credentials.without_credentials(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, queries.tokenizer_file(), queries.END_ID)


STAGES = [
    ("quality_rules", reject_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("credentials", remove_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is written and read again.

    A stage's own work tables are removed once its result is written.
    """
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        with temporary_tables(spark):
            docs = saved_at(stage(spark, docs, data_dir), path)
    return docs
