"""Feature preparation: score classes, equal-width levels, transactions, string
indexes, one-hot indicators, seeded splits and labelled points.

Learned state (level bounds, indexes, medians) is a small aggregate; applying
it is a projection, so a fit on training rows applies to any other table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.columns import score_class, score_class_label
from bazaarlens.session import write_and_reload

# Five equal-width levels, lowest first.
LEVEL_LABELS = ("Very Low", "Low", "Medium", "High", "Very High")
# Measures discretised into levels for rule mining.
LEVEL_COLUMNS = ("price", "stock", "rating_count", "primaryPrice", "sales_count_week", "preparationDays", "weight")
# Flags that become 1/0 items.
ITEM_FLAGS = ("has_variation", "has_delivery", "isFreeShipping", "IsAvailable", "IsSaleable", "vendor_has_delivery")
# The three model features, in vector order.
FEATURES = ("sales_count_week", "price", "rating_average")
# Copies of one repeated row that a task writes out in one go.
COPIES_PER_BLOCK = 10_000
# Keys of repeated rows that every worker may hold, about 30 MB.
BROADCAST_KEYS = 1_000_000


def score_classes(listings: DataFrame, score: str = "_score") -> DataFrame:
    """Rows per score class (0, 1, 2 and NULL) with the class label."""
    return listings.groupBy(score_class(score).alias("class"), score_class_label(score).alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def level_bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with ``lo_<c>`` and ``w_<c>`` = (max - min) / 5 per column."""
    n = float(len(LEVEL_LABELS))
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"lo_{c}"), F.max(c).cast("double").alias(f"hi_{c}")]
    row = df.agg(*aggs)
    return row.select(
        *[F.col(f"lo_{c}") for c in cols],
        *[((F.col(f"hi_{c}") - F.col(f"lo_{c}")) / F.lit(n)).alias(f"w_{c}") for c in cols],
    )


def level_of(x: Column, lo: Column, w: Column) -> Column:
    """Very Low below lo + w, ... High below lo + 4w, else Very High; NULL stays NULL."""
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for i, label in enumerate(LEVEL_LABELS[:-1], start=1):
        expr = expr.when(x < lo + F.lit(float(i)) * w, F.lit(label))
    return expr.otherwise(F.lit(LEVEL_LABELS[-1]))


def add_levels(df: DataFrame, cols: Sequence[str] = LEVEL_COLUMNS, score: str = "_score") -> DataFrame:
    """Add ``<c>_category`` levels for the columns and ``score_category`` (Low/Medium/High).

    Bounds are one aggregate row joined by broadcast, so this stays one plan.
    """
    bounds = level_bounds(df, cols)
    with_bounds = df.crossJoin(F.broadcast(bounds))
    levels = {f"{c}_category": level_of(F.col(c), F.col(f"lo_{c}"), F.col(f"w_{c}")) for c in cols}
    levels["score_category"] = score_class_label(score)
    out = with_bounds.withColumns(levels)
    return out.drop(*bounds.columns)


def item(name: str, value: Column) -> Column:
    """``<name>_<value>``, NULL when the value is NULL."""
    return F.concat(F.lit(f"{name}_"), value)


def transactions(levelled: DataFrame, cols: Sequence[str] = LEVEL_COLUMNS, flags: Sequence[str] = ITEM_FLAGS) -> DataFrame:
    """(_id, items): one sorted array of column-value items per row; NULLs give no item."""
    parts = [item(f"{c}_category", F.col(f"{c}_category")) for c in cols]
    parts.append(item("score_category", F.col("score_category")))
    parts.append(item("rating_average", F.col("rating_average").cast("double").cast("string")))
    parts += [item(f, F.col(f).cast("int").cast("string")) for f in flags]
    items = F.array_sort(F.array_compact(F.array(*parts)))
    return levelled.select("_id", items.alias("items"))


def value_arrays(df: DataFrame) -> DataFrame:
    """(_id, values): the row's values as text in column order, NULL written 'null'."""
    vals = F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns])
    return df.select("_id", vals.alias("values"))


def string_index_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column and non-NULL value: rows and index (frequency descending, ties by value).

    The window is partitioned by column over distinct values, which for the
    low-cardinality columns this is meant for is a handful of rows.
    """
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
    ).where(F.col("value").isNotNull())
    freq = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return freq.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def one_hot(df: DataFrame, col: str, keep: Sequence[str] = ("_id",), min_levels: int = 0) -> DataFrame:
    """Indicator columns ``<col>_<i>`` by frequency index; NULL and unseen values give all 0.

    MLlib's StringIndexer (frequency order, ties alphabetical) keeps an extra
    index for invalid values, which OneHotEncoder's dropLast removes, so k
    levels give k indicator columns; at least ``min_levels`` columns are
    returned (all 0.0 beyond the observed levels) so the schema is stable.
    """
    if df.where(F.col(col).isNotNull()).limit(1).count() == 0:
        return df.select(*keep, *[F.lit(0.0).alias(f"{col}_{i}") for i in range(min_levels)])
    indexer = StringIndexer(inputCol=col, outputCol=f"_{col}_idx", handleInvalid="keep", stringOrderType="frequencyDesc")
    model = indexer.fit(df)
    k = len(model.labels)
    encoder = OneHotEncoder(inputCols=[f"_{col}_idx"], outputCols=[f"_{col}_vec"], dropLast=True, handleInvalid="keep")
    encoded = encoder.fit(model.transform(df)).transform(model.transform(df))
    arr = vector_to_array(F.col(f"_{col}_vec"))
    pads = [F.lit(0.0).alias(f"{col}_{i}") for i in range(k, min_levels)]
    return encoded.select(*keep, *[arr[i].alias(f"{col}_{i}") for i in range(k)], *pads)


def labelled(df: DataFrame, fills: dict[str, float | None], features: Sequence[str] = FEATURES, id_col: str = "_id") -> DataFrame:
    """(id, label, features array<double>) with NULL features replaced by ``fills``."""
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(fills.get(c)).cast("double")) for c in features]
    return df.where(F.col("_score").isNotNull()).select(
        F.col(id_col).alias("id"), score_class("_score").alias("label"), F.array(*feats).alias("features")
    )


def with_split(df: DataFrame, weights: Sequence[float], names: Sequence[str], seed: int) -> DataFrame:
    """``df`` with a ``split`` column: each row drawn independently with the given weights.

    The draw is a hash of the row's values, the seed and, since repeated rows
    are drawn separately, the number of the copy. So it is the same however the
    rows are partitioned. Only repeated rows are shuffled, to number their copies.
    They travel as a count and are written out again in blocks, which keeps a much
    repeated row from filling one task.
    """

    def drawn(rows: DataFrame) -> DataFrame:
        draw = F.pmod(F.xxhash64(*df.columns, "_copy", F.lit(seed)), F.lit(1 << 53)) / (1 << 53)
        return rows.select(*df.columns, _side(draw, weights, names).alias("split"))

    keyed = df.withColumn("_row", F.xxhash64(*df.columns))
    repeated = write_and_reload(keyed.groupBy("_row").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_row"), "repeated_rows")
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    once = keyed.join(repeated, "_row", "left_anti").withColumn("_copy", F.lit(0).cast("bigint"))
    copies = keyed.join(repeated, "_row", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    blocks = copies.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(COPIES_PER_BLOCK))))
    to = F.least(F.col("_from") + COPIES_PER_BLOCK, F.col("_n")) - 1
    again = blocks.repartition(*df.columns, "_from").withColumn("_copy", F.explode(F.sequence("_from", to)))
    return drawn(once).unionByName(drawn(again))


def _side(draw: Column, weights: Sequence[float], names: Sequence[str]) -> Column:
    side = F.lit(names[-1])
    for i in reversed(range(len(names) - 1)):
        side = F.when(draw < sum(weights[: i + 1]) / sum(weights), names[i]).otherwise(side)
    return side


def split_by_key(key: str, weights: Sequence[float], names: Sequence[str], seed: int) -> Column:
    """The side of a row, drawn from ``key`` and the seed alone.

    All rows of one key go to the same side, whatever else the table holds, and
    nothing is shuffled.
    """
    return _side(F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 53)) / (1 << 53), weights, names)
