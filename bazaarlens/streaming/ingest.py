"""Incremental preparation of listing exports that arrive as files.

New export files dropped into a folder are read with the declared listings
schema, prepared exactly as the batch jobs prepare them (converted money,
valid discount) and appended to a Parquet table. The checkpoint records which
files were processed, so a restarted or re-run job picks up only new files,
and a lost executor replays from the checkpoint. Preparation is stateless, so
the stream keeps no state between files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bazaarlens.operators.prepare import prepare_listings
from bazaarlens.sources.csv import READ_OPTIONS, restored_text
from bazaarlens.sources.listings import LISTINGS_SCHEMA


def listing_stream(
    spark: SparkSession, source_dir: str, fmt: str = "parquet", max_files: int = 100, line_safe: bool = False
) -> DataFrame:
    """A streaming DataFrame of listing rows from files arriving in ``source_dir``.

    CSV files are read as ``read_csv`` reads them, with the same ``line_safe``.
    """
    reader = spark.readStream.schema(LISTINGS_SCHEMA).option("maxFilesPerTrigger", max_files)
    if fmt == "csv":
        # A malformed line stops the stream; NULLs in its place would be dropped unseen.
        reader = reader.options(**READ_OPTIONS)
    rows = reader.format(fmt).load(source_dir)
    return restored_text(rows) if fmt == "csv" and line_safe else rows


def start_prepared_ingest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    once: bool = True,
    line_safe: bool = False,
) -> StreamingQuery:
    """Append prepared rows of new export files to the Parquet table at ``target_dir``.

    With ``once`` the query processes the files present now and stops
    (``availableNow``); otherwise it keeps watching the folder every minute.
    """
    prepared = prepare_listings(listing_stream(spark, source_dir, fmt, line_safe=line_safe))
    writer = (
        prepared.writeStream.format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
