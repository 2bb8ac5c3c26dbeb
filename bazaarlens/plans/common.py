"""Inputs shared by the jobs, and their SQL statements for cross-checking.

The SQL constants describe the same rows in plain SQL over tables named
``listings``, ``knn_probes`` and ``category_labels``; the test-suite runs them
in DuckDB and compares with the Spark results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.operators.prepare import prepare_listings
from bazaarlens.sources.listings import read_listings

# Prepared rows in SQL: converted money columns, the discount, valid discounts only.
PREPARED_ROWS_SQL = """
WITH converted AS (
    SELECT * REPLACE (
        price * CAST(0.00038 AS DOUBLE) AS price,
        primaryPrice * CAST(0.00038 AS DOUBLE) AS primaryPrice,
        vendor_freeShippingToIran * CAST(0.00038 AS DOUBLE) AS vendor_freeShippingToIran,
        vendor_freeShippingToSameCity * CAST(0.00038 AS DOUBLE) AS vendor_freeShippingToSameCity)
    FROM listings
), with_discount AS (
    SELECT *, CASE WHEN primaryPrice IS NULL OR price IS NULL THEN NULL
                   WHEN primaryPrice = 0 THEN CAST(0 AS DOUBLE)
                   ELSE (primaryPrice - price) / primaryPrice * CAST(100 AS DOUBLE) END AS discount
    FROM converted
), prepared AS (
    SELECT * FROM with_discount WHERE discount BETWEEN 0 AND 100
)
"""


def load_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows of the folder's listings (lazy; nothing is written)."""
    return prepare_listings(read_listings(spark, data_dir))
