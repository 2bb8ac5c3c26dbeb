"""Cleaning jobs: sparse columns, NULL audit, constant and high-cardinality columns,
median and mode fills, outlier removal and the prepared table.

Jobs whose result is a table (cleaned, filled, prepared, outlier-free) write
it under the session's checkpoint folder and return the summary; the
``*_table`` helpers return the table itself for further jobs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.functions.columns import columns_of
from bazaarlens.operators import clean as ops
from bazaarlens.operators import insights as ins
from bazaarlens.operators.features import with_split
from bazaarlens.plans.common import PREPARED_ROWS_SQL, load_prepared
from bazaarlens.plans.profile import ALL_COLUMNS, STRING_COLUMNS
from bazaarlens.session import write_and_reload, write_table
from bazaarlens.sources.listings import LISTINGS_SCHEMA, read_listings

log = logging.getLogger(__name__)

# Numeric listing columns filled with their median before modelling.
MEDIAN_FILL_COLUMNS = (
    "price",
    "primaryPrice",
    "sales_count_week",
    "stock",
    "rating_average",
    "rating_count",
    "rating_signals",
    "weight",
    "preparationDays",
)
# Columns screened for outliers before the weight analysis.
OUTLIER_COLUMNS = ("weight", "price")

# Columns a model may use, as they come from the export.
PREPROCESSED = (
    "price",
    "weight",
    "stock",
    "sales_count_week",
    "rating_average",
    "preparationDays",
    "has_variation",
    "isFreeShipping",
    "status_title",
    "categoryTitle",
)

BOOLEAN_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields if isinstance(f.dataType, T.BooleanType)]
NUMERIC_OR_BOOLEAN = [
    f.name for f in LISTINGS_SCHEMA.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.BooleanType))
]


def _write(df: DataFrame, name: str) -> str:
    path = write_table(df, name)
    log.info("wrote %s to %s", name, path)
    return path


# ------------------------------------------------------------- sparse columns


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing column: NULL share and whether it is kept (share <= 0.2).

    The listings with the kept columns are written as a table.
    """
    _write(listings_without_sparse_columns(spark, data_dir), "dense_listings")
    return ops.sparse_column_decisions(read_listings(spark, data_dir)).orderBy("_pos").drop("_pos")


def listings_without_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings projected to the columns that are not too sparse."""
    return ops.drop_sparse_columns(read_listings(spark, data_dir))


def preprocessed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored listings split 80/20, NULLs filled and text columns encoded as the training rows say.

    Returns ``split`` (train or test), the key, the score, the filled numeric
    columns, booleans as 0 and 1, and one 0/1 column per encoded value.
    """
    kept = read_listings(spark, data_dir).where(F.col("_score").isNotNull()).select("_id", "_score", *PREPROCESSED)
    split = write_and_reload(with_split(kept, (0.8, 0.2), ("train", "test"), 42), "preprocess_split")
    parts = [split.where(F.col("split") == name) for name in ("train", "test")]
    types = dict(kept.dtypes)
    numeric = [c for c in PREPROCESSED if types[c] not in ("string", "boolean")]
    done = ops.preprocess(*parts, numeric, [c for c in PREPROCESSED if c not in numeric])
    return done.train.unionByName(done.test)


def null_share_sql(c: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE)"


DROP_SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {null_share_sql(c)} AS null_share, {null_share_sql(c)} <= CAST(0.2 AS DOUBLE) AS kept "
    f"FROM listings"
    for c in ALL_COLUMNS
)


# ------------------------------------------------------------------ NULL audit


def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows: sparse columns dropped, then rows with any NULL dropped."""
    return ops.null_audit(read_listings(spark, data_dir)).cleaned


def listing_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit NULLs, drop sparse columns and incomplete rows, write the cleaned table."""
    audit = ops.null_audit(read_listings(spark, data_dir))
    _write(audit.cleaned, "cleaned_listings")
    return audit.report


def _null_audit_sql() -> str:
    shares = ", ".join(f"{null_share_sql(c)} AS s_{c}" for c in ALL_COLUMNS)
    kept = " + ".join(f"CAST(s_{c} <= CAST(0.2 AS DOUBLE) AS INTEGER)" for c in ALL_COLUMNS)
    complete = " AND ".join(f"({c} IS NOT NULL OR s_{c} > CAST(0.2 AS DOUBLE))" for c in ALL_COLUMNS)
    cells = " + ".join(f"CASE WHEN s_{c} <= CAST(0.2 AS DOUBLE) AND {c} IS NULL THEN 1 ELSE 0 END" for c in ALL_COLUMNS)
    return f"""
WITH shares AS (SELECT {shares} FROM listings),
audit AS (
    SELECT count(*) AS rows_in, CAST({len(ALL_COLUMNS)} AS INTEGER) AS columns_in,
           CAST(any_value({kept}) AS INTEGER) AS columns_kept,
           count(*) FILTER (WHERE {complete}) AS rows_kept,
           CAST(sum({cells}) AS BIGINT) AS null_cells_before
    FROM listings CROSS JOIN shares)
SELECT rows_in, columns_in, columns_kept, rows_kept, rows_in - rows_kept AS rows_removed,
       CAST(100 AS DOUBLE) * (rows_in - rows_kept) / rows_in AS pct_removed, null_cells_before,
       CAST(null_cells_before AS DOUBLE) / CAST(rows_in * columns_kept AS DOUBLE) AS null_cell_rate_before,
       CASE WHEN rows_kept > 0 THEN CAST(0 AS DOUBLE) END AS null_cell_rate_after
FROM audit
"""


LISTING_NULL_AUDIT_SQL = _null_audit_sql()


# ------------------------------------------------------------ constant columns


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and boolean columns with their spread; kept when stddev > 0."""
    return ops.constant_column_decisions(read_listings(spark, data_dir)).orderBy("_pos").drop("_pos")


CONSTANT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, stddev_samp(CAST({c} AS DOUBLE)) AS stddev, "
    f"coalesce(stddev_samp(CAST({c} AS DOUBLE)) > 0, false) AS kept FROM listings"
    for c in NUMERIC_OR_BOOLEAN
)


# ----------------------------------------------------- high-cardinality strings


def drop_high_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """String columns (at most 20% NULL) and whether they have at most ten values."""
    return ops.high_cardinality_decisions(read_listings(spark, data_dir))


DROP_HIGH_CARDINALITY_SQL = "SELECT column_name, distinct_values, distinct_values <= 10 AS kept FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {null_share_sql(c)} AS share, CAST(greatest(count(DISTINCT {c}), 1) AS BIGINT) "
    f"AS distinct_values FROM listings"
    for c in STRING_COLUMNS
) + ") WHERE share <= CAST(0.2 AS DOUBLE)"


# ----------------------------------------------------------------- fills


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of each numeric column; writes the filled listings."""
    listings = read_listings(spark, data_dir)
    fill = ops.fit_median_fill(listings, MEDIAN_FILL_COLUMNS)
    _write(fill.transform(listings), "median_filled_listings")
    return fill.stats.select("column_name", "fill_value", "filled_rows")


def mode_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each string and boolean column; writes the filled listings."""
    listings = read_listings(spark, data_dir)
    cols = columns_of(listings, "string", "boolean")
    fill = ops.fit_mode_fill(listings, cols)
    _write(fill.transform(listings), "mode_filled_listings")
    return fill.stats


def _mode_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name,
       (SELECT CAST({c} AS VARCHAR) FROM listings WHERE {c} IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, 1 ASC LIMIT 1) AS fill_value,
       coalesce((SELECT count(*) FROM listings WHERE {c} IS NOT NULL GROUP BY CAST({c} AS VARCHAR)
        ORDER BY count(*) DESC LIMIT 1), 0) AS fill_count,
       CASE WHEN count({c}) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) ELSE 0 END AS filled_rows
FROM listings"""


MODE_IMPUTATION_SQL = "\nUNION ALL\n".join(
    _mode_sql(f.name) for f in LISTINGS_SCHEMA.fields if isinstance(f.dataType, (T.StringType, T.BooleanType))
)


# ------------------------------------------------------------------ outliers


def outlier_filter(spark: SparkSession, data_dir: str) -> ops.OutlierFilter:
    return ops.iqr_filter(load_prepared(spark, data_dir), OUTLIER_COLUMNS)


def weight_price_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate IQR fences of weight and price over prepared rows; writes the kept rows."""
    prepared = load_prepared(spark, data_dir)
    flt = ops.iqr_filter(prepared, OUTLIER_COLUMNS)
    path = _write(flt.kept, "outlier_free_listings")
    kept_rows = spark.read.parquet(path).count()
    total = prepared.count()
    return flt.fences.select(
        "*",
        F.lit(kept_rows).cast("bigint").alias("rows_kept"),
        F.lit(total - kept_rows).cast("bigint").alias("rows_removed"),
    )


def price_by_weight_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per equal-width weight bin after removing weight and price outliers."""
    return ins.price_by_weight_bin(outlier_filter(spark, data_dir).kept)


# ------------------------------------------------------------------ prepared


def prepared_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared table (all columns, converted, plus discount); return its key columns."""
    path = _write(load_prepared(spark, data_dir), "prepared_listings")
    return prepared_key_columns(spark.read.parquet(path))


def prepared_key_columns(prepared: DataFrame) -> DataFrame:
    return prepared.select(
        "_id",
        "vendor_id",
        "price",
        "primaryPrice",
        "vendor_freeShippingToIran",
        "vendor_freeShippingToSameCity",
        "discount",
        "_score",
    )


PREPARED_LISTINGS_SQL = PREPARED_ROWS_SQL + """
SELECT _id, vendor_id, price, primaryPrice, vendor_freeShippingToIran, vendor_freeShippingToSameCity, discount, _score
FROM prepared
"""
