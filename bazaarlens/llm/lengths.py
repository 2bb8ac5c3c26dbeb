"""Exact histogram of encoded document lengths with answers for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.llm.storage import saved
from bazaarlens.llm.tokens import ID_BYTES, encode_in_slices

# Lengths per block of the two-level running sums.
_BLOCK = 4096


def with_token_count(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of the whole text (0 for null or empty)."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([len(x) // ID_BYTES for x in encode_in_slices(tokenizer_file, texts.tolist())], dtype="int64")

    return docs.withColumn(into, count.asNondeterministic()(F.col(text)))


def length_histogram(counted: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, in which suffix sums answer any limit.

    For a limit L take the row of the smallest ``n_tokens >= L``:
    ``documents_from`` documents reach L, ``tokens_from`` is what they hold, and
    ``tokens_all - tokens_from + L * documents_from`` is the corpus after
    truncation to L (``tokens_truncated`` gives it for L = ``n_tokens``).
    ``share_below`` is the share of shorter documents, so the q-quantile is the
    largest ``n_tokens`` with ``share_below <= q``. Null lengths are left out;
    an empty table gives no rows.

    Suffix sums run within blocks of lengths and over block totals, so no task
    sees more than one block or the list of blocks.
    """
    sizes = (
        counted.where(F.col(length).isNotNull())
        .groupBy(F.col(length).cast("long").alias("n_tokens"))
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("block", F.floor(F.col("n_tokens") / _BLOCK))
    )
    # Read twice below; without this the texts would be encoded twice.
    sizes = saved(sizes, "length-histogram")
    blocks = sizes.groupBy("block").agg(
        F.sum("documents").alias("block_documents"),
        F.sum(F.col("documents") * F.col("n_tokens")).alias("block_tokens"),
    )
    # One row per 4096 lengths: a text of a billion tokens makes 250,000 at most.
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("block_documents").over(everything).alias("documents_all"),
        F.sum("block_tokens").over(everything).alias("tokens_all"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        sizes.join(blocks, "block")
        .withColumn("documents_from", F.col("later_documents") + F.sum("documents").over(longer))
        .withColumn("tokens_from", F.col("later_tokens") + F.sum(F.col("documents") * F.col("n_tokens")).over(longer))
        .select(
            "n_tokens",
            "documents",
            "documents_from",
            "tokens_from",
            (F.col("tokens_all") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("tokens_truncated"),
            "tokens_all",
            (1 - F.col("documents_from") / F.col("documents_all")).alias("share_below"),
        )
    )
