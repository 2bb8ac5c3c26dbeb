"""Profiling of a table: size, column roles, NULLs, numeric summaries, histograms.

Every profile reads the table once with one wide aggregate (or one unpivot
and one grouped aggregate), whatever the number of columns, and returns a
long-form DataFrame with a row per column (or per column and bin).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.functions.columns import columns_of, is_numeric
from bazaarlens.operators.quantiles import column_quantiles

HISTOGRAM_BINS = 30
# Multiplier of the interquartile range for the trimming fences.
IQR_K = 1.5


def table_overview(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)).cast("int"))


def simple_type(dtype: T.DataType) -> str:
    return dtype.simpleString()


def role_of(dtype: T.DataType) -> str:
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.DecimalType):
        return "decimal"
    if is_numeric(dtype):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "categorical"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "timestamp"
    if isinstance(dtype, T.ArrayType):
        return "array"
    if isinstance(dtype, T.StructType):
        return "struct"
    return "other"


def roles_of(dtype: T.DataType) -> list[str]:
    """All roles of a type, in order; a decimal is numeric too."""
    role = role_of(dtype)
    return ["decimal", "numeric"] if role == "decimal" else [role]


def _long(row_df: DataFrame, items: list) -> DataFrame:
    return row_df.select(F.inline(F.array(*items)))


def _family(dtype: T.DataType) -> str:
    """Columns of one family share one typed unpivot: integral, fractional, boolean or text."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "bigint"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return "double"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return "string"


def _comparable(df: DataFrame, name: str) -> Column:
    """A column in the type of its family; nested values as a digest of their exact JSON text."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.sha2(F.to_json(F.struct(name), {"ignoreNullFields": "false"}), 256)
    return F.col(name).cast(_family(dtype))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct values per column, a present NULL counted as one value.

    Columns are unpivoted per type family to (column, value) and deduplicated in
    one shuffle of distinct pairs per family, so the cost does not grow with a
    separate pass per column, and values keep their type (no text conversion).
    """
    cols = list(cols)
    families: dict[str, list[tuple[int, str]]] = {}
    for i, c in enumerate(cols):
        families.setdefault(_family(df.schema[c].dataType), []).append((i, c))
    parts = []
    for fam, members in families.items():
        stacked = df.select(
            F.inline(F.array(*[F.struct(F.lit(i).alias("_i"), _comparable(df, c).alias("_v")) for i, c in members]))
        )
        pairs = stacked.groupBy("_i", "_v").agg(F.lit(1).alias("_one"))
        parts.append(pairs.groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_values")))
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "_i int, column_name string")
    return names.join(counted, "_i", "left").select(
        "column_name", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values")
    )


def column_roles(df: DataFrame) -> DataFrame:
    """Per column: Spark type, role, distinct values (NULL as one) and binary flag."""
    meta = df.sparkSession.createDataFrame(
        [(f.name, simple_type(f.dataType), role_of(f.dataType), i) for i, f in enumerate(df.schema.fields)],
        "column_name string, spark_type string, role string, _pos int",
    )
    counts = distinct_counts(df, df.columns)
    return (
        meta.join(counts, "column_name")
        .withColumn("is_binary", F.col("distinct_values") == 2)
        .orderBy("_pos")
        .drop("_pos")
    )


def table_roles(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: all roles, distinct values (NULL as one) and binary flag."""
    parts = []
    for name, df in tables.items():
        meta = df.sparkSession.createDataFrame([(f.name, roles_of(f.dataType)) for f in df.schema.fields], "column_name string, roles array<string>")
        counted = meta.join(distinct_counts(df, df.columns), "column_name")
        parts.append(counted.select(F.lit(name).alias("table_name"), "column_name", "roles", "distinct_values", (F.col("distinct_values") == 2).alias("is_binary")))
    return reduce(DataFrame.unionByName, parts)


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: ``_rows`` and ``null_<c>`` for every column."""
    cols = list(cols or df.columns)
    return df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols]
    )


def null_profile(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """NULL count and percentage per column, highest percentage first."""
    cols = df.columns
    row = null_counts(df, cols)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"null_{c}").alias("null_count"),
            F.try_divide(F.lit(100.0) * F.col(f"null_{c}"), F.col("_rows")).alias("null_pct"),
        )
        for c in cols
    ]
    out = _long(row, items)
    if only_missing:
        out = out.where(F.col("null_count") > 0)
    return out.orderBy(F.desc("null_pct"), F.asc("column_name"))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max (as doubles) per numeric column."""
    cols = list(cols or columns_of(df, "numeric"))
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c_{c}"),
            F.avg(x).alias(f"a_{c}"),
            F.stddev_samp(x).alias(f"s_{c}"),
            F.min(x).alias(f"lo_{c}"),
            F.max(x).alias(f"hi_{c}"),
        ]
    row = df.agg(*aggs)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"c_{c}").alias("count"),
            F.col(f"a_{c}").alias("mean"),
            F.col(f"s_{c}").alias("stddev"),
            F.col(f"lo_{c}").alias("min"),
            F.col(f"hi_{c}").alias("max"),
        )
        for c in cols
    ]
    return _long(row, items)


def string_cardinality(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct values per string column, NULL counted as one when present."""
    return distinct_counts(df, list(cols or columns_of(df, "string")))


def numeric_histograms(df: DataFrame, cols: Sequence[str] | None = None, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of every numeric column with values (booleans excluded).

    lo and hi are the column's min and max (widened by 0.5 each way when
    equal); bins are left-closed and the last one is closed. All bins appear,
    empty ones with frequency 0. One wide aggregate finds the bounds, and a
    second pass counts (column, bin) pairs.
    """
    cols = list(cols or columns_of(df, "numeric"))
    values = [F.col(c).cast("double") for c in cols]
    ends = df.agg(*(F.struct(F.min(v), F.max(v)).alias(f"_{i}") for i, v in enumerate(values))).first() if cols else ()
    bounds, placed = [], []
    for i, (low, high) in enumerate(ends):
        if low is None:
            continue
        low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
        width = (high - low) / bins
        bounds.append((i, cols[i], low, width))
        bin_ = F.least(F.floor((values[i] - F.lit(low)) / F.lit(width)), F.lit(bins - 1)).cast("int")
        placed.append(F.struct(F.lit(i).alias("_i"), F.when(values[i].isNotNull(), bin_).alias("bin")))
    none = F.array().cast("array<struct<_i:int,bin:int>>")
    binned = df.select(F.inline(F.array(*placed) if placed else none)).where(F.col("bin").isNotNull())
    counts = binned.groupBy("_i", "bin").agg(F.count(F.lit(1)).alias("frequency"))
    columns = df.sparkSession.createDataFrame(bounds, "_i int, column_name string, _lo double, _w double")
    grid = columns.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return grid.join(counts, ["_i", "bin"], "left").select(
        "column_name",
        "bin",
        (F.col("_lo") + F.col("bin").cast("double") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1).cast("double") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("frequency"), F.lit(0).cast("bigint")).alias("frequency"),
    )


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = IQR_K) -> dict[str, tuple[float, float]]:
    """Inclusive fences q1 - k * iqr and q3 + k * iqr of every column with values, from exact quartiles."""
    quartiles = column_quantiles(df, cols, [0.25, 0.75])
    return {c: (q1 - k * (q3 - q1), q3 + k * (q3 - q1)) for c, (q1, q3) in quartiles.items() if q1 is not None}


def trimmed_histograms(
    df: DataFrame, cols: Sequence[str] | None = None, bins: int = HISTOGRAM_BINS, k: float = IQR_K
) -> DataFrame:
    """Histograms after trimming each column to its own exact IQR fences.

    The fences are two numbers per column, so trimming is a plain projection.
    """
    fences = iqr_fences(df, list(cols or columns_of(df, "numeric")), k)
    kept = [F.when(F.col(c).cast("double").between(*ends), F.col(c)).alias(c) for c, ends in fences.items()]
    return numeric_histograms(df.select(*kept), list(fences), bins)
