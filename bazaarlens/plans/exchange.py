"""CSV exchange of the listing export, and the one-run data study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.operators import profile, stats
from bazaarlens.plans.cleaning import NUMERIC_OR_BOOLEAN
from bazaarlens.plans.profile import STRING_COLUMNS
from bazaarlens.session import fresh_path
from bazaarlens.sources.csv import read_csv, write_csv
from bazaarlens.sources.listings import LISTINGS_SCHEMA, read_listings


def listing_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings as CSV with a header and read them back by the declared schema."""
    path = fresh_path(spark, "listings_csv")
    write_csv(read_listings(spark, data_dir), path, line_safe=True)
    return read_csv(spark, path, LISTINGS_SCHEMA, line_safe=True)


LISTING_CSV_ROUND_TRIP_SQL = (
    "SELECT * REPLACE (" + ", ".join(f"NULLIF({c}, '') AS {c}" for c in STRING_COLUMNS) + ") FROM listings"
)


def listing_data_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column roles, NULL shares, histograms, trimmed histograms and the correlation matrix.

    Each section is written as its own table under one fresh folder; the
    returned table lists the sections with their row counts and locations.
    """
    listings = read_listings(spark, data_dir)
    sections = {
        "column_roles": profile.column_roles(listings),
        "null_profile": profile.null_profile(listings),
        "numeric_histograms": profile.numeric_histograms(listings),
        "trimmed_histograms": profile.trimmed_histograms(listings),
        "correlation_matrix": stats.correlation_matrix(listings, NUMERIC_OR_BOOLEAN),
    }
    root = fresh_path(spark, "data_study")
    rows = []
    for name, df in sections.items():
        path = f"{root}/{name}"
        df.write.parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "section string, rows bigint, path string").withColumn(
        "listings", F.lit(listings.count()).cast("bigint")
    )
