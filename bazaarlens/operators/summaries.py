"""Two generic builders behind most insights: grouped and binned summaries.

Bin bounds come from a one-row aggregate that is broadcast back to the rows
(its size is one row whatever the data size), so a binned summary is one plan
with two scans of the pruned columns and no driver round trip. Grouping uses
Spark's partial aggregation, so a hot key is combined on the map side before
the shuffle and no group is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.columns import bin_center, equal_width_bin


def score_stats(measure: str = "_score", prefix: str = "score", median_accuracy: int | None = None) -> list[Column]:
    """count, mean and sample stddev of a measure; optionally its approximate median.

    With ``median_accuracy`` a the median is an observed value whose rank is
    within n / a of n / 2 (Greenwald-Khanna, one pass, bounded memory).
    """
    m = F.col(measure)
    aggs = [
        F.count(F.lit(1)).alias("listings"),
        F.avg(m).alias(f"avg_{prefix}"),
        F.stddev_samp(m).alias(f"stddev_{prefix}"),
    ]
    if median_accuracy:
        aggs.append(F.percentile_approx(m, 0.5, median_accuracy).alias(f"median_{prefix}"))
    return aggs


def grouped_summary(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """``groupBy(keys).agg(aggs)``; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(*aggs)


def range_bounds(df: DataFrame, value: str, n: int) -> DataFrame:
    """One row: lo, hi and width = (hi - lo) / n over the non-NULL values."""
    v = F.col(value)
    return df.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(n))
    )


def binned_summary(
    df: DataFrame,
    value: str,
    n: int,
    aggs: Sequence[Column],
    bin_name: str = "bin",
    center_name: str = "bin_center",
) -> DataFrame:
    """Equal-width floor bins of ``value`` and ``aggs`` per bin.

    bin = floor((x - lo) / w) with w = (hi - lo) / n, so the maximum lands in an
    extra bin n; NULL values, and every value when w is 0, form the NULL bin.
    Only bins that hold rows appear.
    """
    bounds = range_bounds(df, value, n)
    lo, w = F.col("_lo"), F.col("_w")
    binned = df.crossJoin(F.broadcast(bounds)).withColumn(
        bin_name, equal_width_bin(F.col(value), lo, w)
    )
    out = binned.groupBy(bin_name, "_lo", "_w").agg(*aggs)
    return out.withColumn(center_name, bin_center(F.col(bin_name), lo, w)).drop("_lo", "_w")


def right_closed_summary(
    df: DataFrame,
    value: str,
    n: int,
    aggs: Sequence[Column],
    fill: dict[str, object] | None = None,
) -> DataFrame:
    """``aggs`` per right-closed interval (e_b, e_(b+1)] on n + 1 even edges.

    Edges are lo + i * w for i < n and hi itself for the last one, as evenly
    spaced edges are usually built. The minimum, NULLs and every value of a
    constant column fall in no bin. All n bins are returned, empty ones with
    ``fill`` values; columns lower, upper and bin_center describe each bin.
    """
    bounds = range_bounds(df, value, n)
    lo, hi, w = F.col("_lo"), F.col("_hi"), F.col("_w")

    def edge(i: int) -> Column:
        return hi if i == n else lo + F.lit(float(i)) * w

    x = F.col(value)
    assign = F.when(x.isNull() | (x <= edge(0)), F.lit(None).cast("int"))
    for b in range(n):
        assign = assign.when(x <= edge(b + 1), F.lit(b))
    binned = df.crossJoin(F.broadcast(bounds)).withColumn("bin", assign).where(F.col("bin").isNotNull())
    per_bin = binned.groupBy("bin").agg(*aggs)
    grid = bounds.select(
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("bin"),
        "_lo",
        "_hi",
        "_w",
    )
    lower = F.when(F.col("bin") == 0, F.col("_lo")).otherwise(F.col("_lo") + F.col("bin").cast("double") * F.col("_w"))
    upper = F.when(F.col("bin") == n - 1, F.col("_hi")).otherwise(
        F.col("_lo") + (F.col("bin") + 1).cast("double") * F.col("_w")
    )
    out = (
        grid.withColumn("lower", lower)
        .withColumn("upper", upper)
        .withColumn("bin_center", (F.col("lower") + F.col("upper")) / F.lit(2.0))
        .join(per_bin, "bin", "left")
        .drop("_lo", "_hi", "_w")
    )
    if fill:
        out = out.fillna(fill)
    return out
