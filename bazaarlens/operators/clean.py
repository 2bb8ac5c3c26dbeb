"""Cleaning: sparse columns, incomplete rows, constant and high-cardinality columns,
median and mode fills, and interquartile outlier filters.

Steps that learn from data are split into ``fit_*`` (one aggregate whose
small result is the fitted state) and an apply step that is a projection or
filter, so a fill fitted on training rows can be applied to any other table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.functions.columns import columns_of

# Largest NULL share of a kept column.
MAX_NULL_SHARE = 0.2
# Largest number of distinct values of a string column kept for one-hot encoding.
MAX_DISTINCT = 10
# Rank accuracy of the imputation median (relative error 0.01).
MEDIAN_FILL_ACCURACY = 100
# Rank accuracy of the outlier quartiles (relative error 0.05).
OUTLIER_ACCURACY = 20
IQR_K = 1.5


def null_shares(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: null_count and null_share = NULL rows / all rows (one pass)."""
    cols = list(df.columns if cols is None else cols)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "_pos int, column_name string, null_count bigint, null_share double, rows bigint"
        )
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols])
    items = [
        F.struct(
            F.lit(i).alias("_pos"),
            F.lit(c).alias("column_name"),
            F.col(f"n_{c}").alias("null_count"),
            F.try_divide(F.col(f"n_{c}").cast("double"), F.col("_rows").cast("double")).alias("null_share"),
            F.col("_rows").alias("rows"),
        )
        for i, c in enumerate(cols)
    ]
    return row.select(F.inline(F.array(*items)))


def sparse_column_decisions(df: DataFrame, max_null: float = MAX_NULL_SHARE) -> DataFrame:
    """Per column: null_share and kept = share <= ``max_null`` (an empty table keeps all)."""
    shares = null_shares(df)
    kept = F.coalesce(F.col("null_share") <= F.lit(max_null), F.lit(True))
    return shares.select("_pos", "column_name", "null_share", kept.alias("kept"))


def kept_columns(df: DataFrame, max_null: float = MAX_NULL_SHARE) -> list[str]:
    """Names of the columns at most ``max_null`` NULL, in table order (one small action)."""
    rows = sparse_column_decisions(df, max_null).where("kept").orderBy("_pos").select("column_name").collect()
    return [r.column_name for r in rows]


def drop_sparse_columns(df: DataFrame, max_null: float = MAX_NULL_SHARE) -> DataFrame:
    """``df`` projected to the columns at most ``max_null`` NULL."""
    return df.select(*kept_columns(df, max_null))


@dataclass
class NullAudit:
    """What NULL cleaning removed, and the cleaned rows."""

    report: DataFrame
    cleaned: DataFrame
    kept: list[str]


def null_audit(df: DataFrame, max_null: float = MAX_NULL_SHARE) -> NullAudit:
    """Drop sparse columns, then incomplete rows; report rows and NULL cells removed.

    The column decision needs one aggregate; everything else stays lazy. The
    report is one aggregate over the input.
    """
    kept = kept_columns(df, max_null)
    cleaned = df.select(*kept).dropna(how="any")
    complete = F.lit(True)
    for c in kept:
        complete = complete & F.col(c).isNotNull()
    null_cells = sum((F.col(c).isNull().cast("bigint") for c in kept), F.lit(0).cast("bigint"))
    rows_in = F.count(F.lit(1))
    rows_kept = F.count_if(complete)
    report = df.agg(
        rows_in.alias("rows_in"),
        rows_kept.alias("rows_kept"),
        F.sum(null_cells).cast("bigint").alias("null_cells_before"),
    ).select(
        "rows_in",
        F.lit(len(df.columns)).cast("int").alias("columns_in"),
        F.lit(len(kept)).cast("int").alias("columns_kept"),
        "rows_kept",
        (F.col("rows_in") - F.col("rows_kept")).alias("rows_removed"),
        F.try_divide(F.lit(100.0) * (F.col("rows_in") - F.col("rows_kept")), F.col("rows_in")).alias("pct_removed"),
        F.coalesce(F.col("null_cells_before"), F.lit(0).cast("bigint")).alias("null_cells_before"),
        F.try_divide(
            F.coalesce(F.col("null_cells_before"), F.lit(0)).cast("double"),
            (F.col("rows_in") * F.lit(len(kept))).cast("double"),
        ).alias("null_cell_rate_before"),
        F.lit(0.0).alias("null_cell_rate_after"),
    )
    return NullAudit(report=report, cleaned=cleaned, kept=kept)


def constant_column_decisions(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric or boolean column: sample stddev and kept = stddev > 0."""
    cols = list(cols or columns_of(df, "numeric", "boolean"))
    row = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in cols])
    items = [
        F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"), F.col(f"s_{c}").alias("stddev"))
        for i, c in enumerate(cols)
    ]
    out = row.select(F.inline(F.array(*items)))
    return out.withColumn("kept", F.coalesce(F.col("stddev") > 0, F.lit(False)))


# ---------------------------------------------------------------- median fill


@dataclass
class MedianFill:
    """Approximate medians fitted on one table, applied to any table."""

    values: dict[str, float | None]
    stats: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        fills = {}
        for c, v in self.values.items():
            if v is None or c not in df.columns:
                continue
            dtype = df.schema[c].dataType
            fills[c] = F.coalesce(F.col(c), F.lit(v).cast(dtype))
        return df.withColumns(fills) if fills else df


def fit_median_fill(df: DataFrame, cols: Sequence[str], accuracy: int = MEDIAN_FILL_ACCURACY) -> MedianFill:
    """One pass: approximate median (an observed value) and NULL count per column."""
    aggs = []
    for c in cols:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m_{c}"))
        aggs.append(F.count(F.col(c)).alias(f"c_{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"z_{c}"))
    row_df = df.agg(*aggs)
    row = row_df.collect()[0]
    values = {c: row[f"m_{c}"] for c in cols}
    stats = df.sparkSession.createDataFrame(
        [(c, values[c], int(row[f"c_{c}"]), int(row[f"z_{c}"])) for c in cols],
        "column_name string, fill_value double, n bigint, filled_rows bigint",
    )
    return MedianFill(values=values, stats=stats)


# ------------------------------------------------------------------ mode fill


def value_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value as text, rows) for every non-NULL value of the columns.

    An unpivot and one grouped count; partial aggregation combines a value
    that fills most rows before the shuffle.
    """
    stacked = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        )
    ).where(F.col("value").isNotNull())
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: most frequent non-NULL value (ties to the smallest) and its count.

    The highest count per column comes first, by hash aggregation; only values
    with that count are then compared. All-NULL columns get a NULL mode.
    """
    freq = value_frequencies(df, cols)
    most = freq.groupBy("column_name").agg(F.max("rows").alias("rows"))
    best = (
        freq.join(most, ["column_name", "rows"])
        .groupBy("column_name", "rows")
        .agg(F.min("value").alias("value"))
        .select("column_name", F.struct("value", "rows").alias("_b"))
    )
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "_pos int, column_name string")
    return names.join(best, "column_name", "left").select(
        "_pos",
        "column_name",
        F.col("_b.value").alias("fill_value"),
        F.coalesce(F.col("_b.rows"), F.lit(0).cast("bigint")).alias("fill_count"),
    )


@dataclass
class ModeFill:
    """Most frequent values fitted on one table, applied to any table."""

    values: dict[str, str | None]
    stats: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        fills = {}
        for c, v in self.values.items():
            if v is None or c not in df.columns:
                continue
            fills[c] = F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
        return df.withColumns(fills) if fills else df


def fit_mode_fill(df: DataFrame, cols: Sequence[str]) -> ModeFill:
    if not cols:
        empty = df.sparkSession.createDataFrame(
            [], "column_name string, fill_value string, fill_count bigint, filled_rows bigint"
        )
        return ModeFill(values={}, stats=empty)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).collect()[0] if cols else {}
    m = modes(df, cols)
    rows = m.collect()
    values = {r.column_name: r.fill_value for r in rows}
    stats = df.sparkSession.createDataFrame(
        [
            (r.column_name, r.fill_value, int(r.fill_count), int(nulls[r.column_name]) if r.fill_value is not None else 0, r._pos)
            for r in rows
        ],
        "column_name string, fill_value string, fill_count bigint, filled_rows bigint, _pos int",
    )
    return ModeFill(values=values, stats=stats.orderBy("_pos").drop("_pos"))


def high_cardinality_decisions(
    df: DataFrame, max_distinct: int = MAX_DISTINCT, max_null: float = MAX_NULL_SHARE
) -> DataFrame:
    """Per string column at most ``max_null`` NULL: distinct values after the mode fill.

    Filling NULLs with the mode adds no new value, so the count is the number of
    distinct non-NULL values, or 1 for an all-NULL column (NULL stays a value).
    """
    strings = columns_of(df, "string")
    shares = {r.column_name: r.null_share for r in null_shares(df, strings).collect()} if strings else {}
    cands = [c for c in strings if shares.get(c) is None or shares[c] <= max_null]
    if not cands:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_values bigint, kept boolean")
    row = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cands])
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.greatest(F.col(c), F.lit(1)).cast("bigint").alias("distinct_values"),
        )
        for c in cands
    ]
    out = row.select(F.inline(F.array(*items)))
    return out.withColumn("kept", F.col("distinct_values") <= max_distinct)


# ----------------------------------------------------------- outlier filters


def approx_fences(df: DataFrame, cols: Sequence[str], accuracy: int = OUTLIER_ACCURACY, k: float = IQR_K) -> DataFrame:
    """Per column: approximate q1 and q3 (observed values) and inclusive fences."""
    row = df.agg(*[F.percentile_approx(F.col(c), [0.25, 0.75], accuracy).alias(c) for c in cols])
    items = [
        F.struct(F.lit(c).alias("column_name"), F.col(c)[0].alias("q1"), F.col(c)[1].alias("q3")) for c in cols
    ]
    q = row.select(F.inline(F.array(*items)))
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column_name",
        F.col("q1").cast("double").alias("q1"),
        F.col("q3").cast("double").alias("q3"),
        (F.col("q1") - F.lit(k) * iqr).cast("double").alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).cast("double").alias("upper_fence"),
    )


def inside_fences(fences: dict[str, tuple[float, float]]) -> Column:
    """Row predicate: every column within its inclusive fences; NULL fails."""
    cond = F.lit(True)
    for c, (lo, hi) in fences.items():
        if lo is None or hi is None:
            cond = cond & F.lit(False)
        else:
            cond = cond & F.coalesce(F.col(c).between(F.lit(lo), F.lit(hi)), F.lit(False))
    return cond


@dataclass
class OutlierFilter:
    fences: DataFrame
    kept: DataFrame
    bounds: dict[str, tuple[float, float]]


def iqr_filter(df: DataFrame, cols: Sequence[str], accuracy: int = OUTLIER_ACCURACY, k: float = IQR_K) -> OutlierFilter:
    """Keep rows inside the approximate IQR fences of every listed column.

    The fences are a handful of numbers, collected once and inlined as literals,
    so the filter is pushed towards the scan.
    """
    fences = approx_fences(df, cols, accuracy, k)
    rows = fences.collect()
    bounds = {r.column_name: (r.lower_fence, r.upper_fence) for r in rows}
    kept = df.where(inside_fences(bounds))
    fences_df = df.sparkSession.createDataFrame(
        [(r.column_name, r.q1, r.q3, r.lower_fence, r.upper_fence) for r in rows],
        "column_name string, q1 double, q3 double, lower_fence double, upper_fence double",
    )
    return OutlierFilter(fences=fences_df, kept=kept, bounds=bounds)


@dataclass
class Preprocessed:
    """Training and test tables filled and encoded from training statistics only."""

    train: DataFrame
    test: DataFrame
    medians: MedianFill
    modes: ModeFill
    encoded: list[str]


def preprocess(
    train: DataFrame,
    test: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    max_distinct: int = MAX_DISTINCT,
) -> Preprocessed:
    """Fill numeric NULLs with training medians and categorical NULLs with training modes,
    then one-hot encode the categorical columns with at most ``max_distinct`` values.
    Boolean columns become 0 and 1.

    Everything is fitted on ``train``; ``test`` only has the fitted state applied,
    so test rows can never change a fill or an encoding.
    """
    medians = fit_median_fill(train, numeric)
    modes = fit_mode_fill(train, categorical)
    filled_train = modes.transform(medians.transform(train))
    filled_test = modes.transform(medians.transform(test))
    flags = {c: F.col(c).cast("int") for c in categorical if dict(train.dtypes)[c] == "boolean"}
    filled_train, filled_test = filled_train.withColumns(flags), filled_test.withColumns(flags)
    texts = [c for c in categorical if c not in flags]
    card = filled_train.agg(*[F.count_distinct(c).alias(c) for c in texts]).collect()[0] if texts else {}
    encode = [c for c in texts if card[c] <= max_distinct]
    if not encode:
        return Preprocessed(filled_train, filled_test, medians, modes, [])
    stages = []
    for c in encode:
        stages.append(StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep"))
    stages.append(
        OneHotEncoder(inputCols=[f"_{c}_idx" for c in encode], outputCols=[f"_{c}_vec" for c in encode], handleInvalid="keep")
    )
    model = Pipeline(stages=stages).fit(filled_train)
    sizes = {c: len(m.labels) for c, m in zip(encode, model.stages[:-1])}

    def expand(df: DataFrame) -> DataFrame:
        out = model.transform(df)
        cols = [c for c in df.columns if c not in encode]
        for c in encode:
            arr = vector_to_array(F.col(f"_{c}_vec"))
            cols += [arr[i].alias(f"{c}_{i}") for i in range(sizes[c])]
        return out.select(*cols)

    return Preprocessed(expand(filled_train), expand(filled_test), medians, modes, encode)
