"""Profiling jobs over the raw listing export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bazaarlens.operators import profile as ops
from bazaarlens.sources.listings import LISTINGS_SCHEMA, read_listings

_FIELDS = LISTINGS_SCHEMA.fields
ALL_COLUMNS = [f.name for f in _FIELDS]
NUMERIC_COLUMNS = [
    f.name for f in _FIELDS if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))
]
STRING_COLUMNS = [f.name for f in _FIELDS if isinstance(f.dataType, T.StringType)]


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the listing export."""
    return ops.table_overview(read_listings(spark, data_dir))


TABLE_OVERVIEW_SQL = f'SELECT count(*) AS "rows", CAST({len(ALL_COLUMNS)} AS INTEGER) AS "columns" FROM listings'


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, role, distinct values and binary flag of every listing column."""
    return ops.column_roles(read_listings(spark, data_dir))


def _distinct_sql(c: str) -> str:
    return (
        f"CAST(count(DISTINCT {c}) + coalesce(max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)"
    )


COLUMN_ROLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, '{ops.simple_type(f.dataType)}' AS spark_type, "
    f"'{ops.role_of(f.dataType)}' AS role, {_distinct_sql(f.name)} AS distinct_values, "
    f"{_distinct_sql(f.name)} = 2 AS is_binary FROM listings"
    for f in _FIELDS
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share of every listing column, highest share first."""
    return ops.null_profile(read_listings(spark, data_dir))


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"CAST(100 AS DOUBLE) * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM listings"
    for c in ALL_COLUMNS
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of every numeric listing column."""
    return ops.describe_numeric(read_listings(spark, data_dir))


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min, "
    f"max(CAST({c} AS DOUBLE)) AS max FROM listings"
    for c in NUMERIC_COLUMNS
)


def string_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every string column, exact text comparison."""
    return ops.string_cardinality(read_listings(spark, data_dir))


STRING_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_distinct_sql(c)} AS distinct_values FROM listings" for c in STRING_COLUMNS
)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms of every numeric listing column, empty bins kept."""
    return ops.numeric_histograms(read_listings(spark, data_dir))


_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM listings WHERE {c} IS NOT NULL"
    for c in NUMERIC_COLUMNS
)


def _histogram_sql(values: str, bins: int = 30) -> str:
    return f"""
, bounds AS (
    SELECT column_name,
           CASE WHEN min(value) = max(value) THEN min(value) - CAST(0.5 AS DOUBLE) ELSE min(value) END AS lo,
           CASE WHEN min(value) = max(value) THEN max(value) + CAST(0.5 AS DOUBLE) ELSE max(value) END AS hi
    FROM {values} GROUP BY column_name)
, widths AS (SELECT column_name, lo, (hi - lo) / CAST({bins} AS DOUBLE) AS w FROM bounds)
, binned AS (
    SELECT v.column_name, CAST(least(floor((v.value - w.lo) / w.w), {bins - 1}) AS INTEGER) AS bin
    FROM {values} v JOIN widths w ON v.column_name = w.column_name)
, counts AS (SELECT column_name, bin, count(*) AS frequency FROM binned GROUP BY column_name, bin)
, grid AS (SELECT column_name, lo, w, CAST(g.range AS INTEGER) AS bin FROM widths CROSS JOIN range(0, {bins}) g)
SELECT grid.column_name, grid.bin, lo + CAST(grid.bin AS DOUBLE) * w AS lower,
       lo + CAST(grid.bin + 1 AS DOUBLE) * w AS upper, coalesce(counts.frequency, 0) AS frequency
FROM grid LEFT JOIN counts ON grid.column_name = counts.column_name AND grid.bin = counts.bin
"""


NUMERIC_HISTOGRAMS_SQL = f"WITH vals AS ({_VALUES_SQL})" + _histogram_sql("vals")


def trimmed_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms after trimming each column to its exact IQR fences."""
    return ops.trimmed_histograms(read_listings(spark, data_dir))


TRIMMED_HISTOGRAMS_SQL = (
    f"WITH vals AS ({_VALUES_SQL})"
    + """
, quartiles AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM vals GROUP BY column_name)
, kept AS (
    SELECT v.column_name, v.value FROM vals v JOIN quartiles q ON v.column_name = q.column_name
    WHERE v.value >= q.q1 - CAST(1.5 AS DOUBLE) * (q.q3 - q.q1)
      AND v.value <= q.q3 + CAST(1.5 AS DOUBLE) * (q.q3 - q.q1))
"""
    + _histogram_sql("kept")
)
