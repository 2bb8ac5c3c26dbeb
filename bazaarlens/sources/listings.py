"""Declared schemas and readers of the marketplace tables.

``listings`` is the raw product export: one row per listing with the vendor's
attributes repeated on every row. ``knn_probes`` holds query points for the
neighbour classifier and ``category_labels`` translates category titles.
Reading with a declared schema skips inference and fails fast on drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("categoryId", T.IntegerType()),
        T.StructField("new_categoryId", T.IntegerType()),
        T.StructField("categoryTitle", T.StringType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("status_title", T.StringType()),
        T.StructField("primaryPrice", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("sales_count_week", T.IntegerType()),
        T.StructField("stock", T.IntegerType()),
        T.StructField("rating_average", T.DoubleType()),
        T.StructField("rating_count", T.IntegerType()),
        T.StructField("rating_signals", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("preparationDays", T.IntegerType()),
        T.StructField("has_variation", T.BooleanType()),
        T.StructField("has_delivery", T.BooleanType()),
        T.StructField("isFreeShipping", T.BooleanType()),
        T.StructField("IsAvailable", T.BooleanType()),
        T.StructField("IsSaleable", T.BooleanType()),
        T.StructField("photo_MEDIUM", T.StringType()),
        T.StructField("photo_SMALL", T.StringType()),
        T.StructField("video_ORIGINAL", T.StringType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("vendor_identifier", T.StringType()),
        T.StructField("vendor_owner_id", T.LongType()),
        T.StructField("vendor_score", T.DoubleType()),
        T.StructField("vendor_cityId", T.IntegerType()),
        T.StructField("vendor_owner_city", T.StringType()),
        T.StructField("vendor_provinceId", T.IntegerType()),
        T.StructField("vendor_status_id", T.IntegerType()),
        T.StructField("vendor_statusId", T.IntegerType()),
        T.StructField("vendor_has_delivery", T.BooleanType()),
        T.StructField("vendor_freeShippingToIran", T.DoubleType()),
        T.StructField("vendor_freeShippingToSameCity", T.DoubleType()),
        T.StructField("_score", T.DoubleType()),
    ]
)

KNN_PROBES_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("sales_count_week", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("rating_average", T.DoubleType()),
        T.StructField("_score", T.DoubleType()),
    ]
)

CATEGORY_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("category_title", T.StringType()),
        T.StructField("label_en", T.StringType()),
    ]
)

SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "knn_probes": KNN_PROBES_SCHEMA,
    "category_labels": CATEGORY_LABELS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def read_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "knn_probes")


def read_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_labels")
