"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Score class boundaries: below 150 is class 0, below 300 class 1, else class 2.
SCORE_CLASS_CUTS = (150.0, 300.0)
# Names of the three score classes, in class order.
SCORE_CLASS_LABELS = ("Low", "Medium", "High")
SCORE_CLASSES = (0, 1, 2)

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_class(score: str | Column) -> Column:
    """0 below 150, 1 below 300, 2 otherwise; NULL stays NULL."""
    s = col_of(score)
    low, high = SCORE_CLASS_CUTS
    return (
        F.when(s.isNull(), F.lit(None).cast("int"))
        .when(s < low, F.lit(0))
        .when(s < high, F.lit(1))
        .otherwise(F.lit(2))
    )


def score_class_label(score: str | Column) -> Column:
    """Low, Medium or High by the same cuts as :func:`score_class`."""
    s = col_of(score)
    low, high = SCORE_CLASS_CUTS
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < low, F.lit(SCORE_CLASS_LABELS[0]))
        .when(s < high, F.lit(SCORE_CLASS_LABELS[1]))
        .otherwise(F.lit(SCORE_CLASS_LABELS[2]))
    )


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def columns_of(df: DataFrame, *kinds: str) -> list[str]:
    """Names of the columns of the given kinds, in table order.

    Kinds: ``numeric`` (integer and floating types), ``boolean``, ``string``.
    """
    out = []
    for f in df.schema.fields:
        if "numeric" in kinds and is_numeric(f.dataType):
            out.append(f.name)
        elif "boolean" in kinds and isinstance(f.dataType, T.BooleanType):
            out.append(f.name)
        elif "string" in kinds and isinstance(f.dataType, T.StringType):
            out.append(f.name)
    return out


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r over the rows where both values are set.

    NULL with fewer than two such rows or when either side is constant, never
    a division error; clamped to [-1, 1] against rounding.
    """
    xc, yc = col_of(x), col_of(y)
    r = F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))
    return F.when(r.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    )


def pair_count(x: str | Column, y: str | Column) -> Column:
    """Rows where both values are set."""
    return F.count_if(col_of(x).isNotNull() & col_of(y).isNotNull())


def equal_width_bin(x: Column, lo: Column, width: Column) -> Column:
    """floor((x - lo) / width) as bigint; NULL when x is NULL or width is 0.

    The top of the range lands in an extra bin n, as floor binning does.
    """
    return F.when(width != 0, F.floor((x - lo) / width)).cast("bigint")


def bin_center(bin_: Column, lo: Column, width: Column) -> Column:
    return lo + (bin_ + F.lit(0.5)) * width


def has_photo() -> Column:
    """Whether a listing has a photo of any size."""
    return F.col("photo_MEDIUM").isNotNull() | F.col("photo_SMALL").isNotNull()


def has_video() -> Column:
    return F.col("video_ORIGINAL").isNotNull()
