"""Tables that cut lineage, written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bazaarlens.session import fresh_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as zstandard Parquet to a new shared path and read it back.

    A lost executor then re-reads files instead of repeating the work, and
    values that depend on row order stay as they were first written.
    """
    return saved_at(df, fresh_path(df.sparkSession, name))


def saved_at(df: DataFrame, path: str) -> DataFrame:
    """``saved`` under a given new path."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
