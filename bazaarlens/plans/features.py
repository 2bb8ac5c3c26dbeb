"""Feature jobs: score classes, levels and transactions of cleaned listings,
string indexes, one-hot status, seeded splits, labelled points and the
train-only imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.functions.columns import columns_of
from bazaarlens.operators import clean, encoding
from bazaarlens.operators import features as ops
from bazaarlens.plans.cleaning import MEDIAN_FILL_COLUMNS, cleaned_listings, null_share_sql
from bazaarlens.plans.profile import ALL_COLUMNS, STRING_COLUMNS
from bazaarlens.session import write_and_reload, write_table
from bazaarlens.sources.listings import LISTINGS_SCHEMA, read_listings

# Listing statuses: three titles, so three indicator columns at least.
STATUS_LEVELS = 3
SPLIT_SEED = 42
SPLIT_WEIGHTS = (0.8, 0.2)
SPLIT_NAMES = ("train", "test")


def score_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per score class: below 150, below 300, otherwise, and NULL."""
    return ops.score_classes(read_listings(spark, data_dir))


SCORE_CLASSES_SQL = """
SELECT CASE WHEN _score IS NULL THEN NULL WHEN _score < 150 THEN 0 WHEN _score < 300 THEN 1 ELSE 2 END AS class,
       CASE WHEN _score IS NULL THEN NULL WHEN _score < 150 THEN 'Low' WHEN _score < 300 THEN 'Medium' ELSE 'High' END
           AS label,
       count(*) AS "rows"
FROM listings GROUP BY 1, 2
"""

# Cleaned rows in SQL: columns over 20% NULL are ignored, rows with a NULL elsewhere dropped.
CLEANED_ROWS_SQL = (
    "WITH shares AS (SELECT "
    + ", ".join(f"{null_share_sql(c)} AS s_{c}" for c in ALL_COLUMNS)
    + " FROM listings)\n, cleaned AS (SELECT listings.* FROM listings CROSS JOIN shares WHERE "
    + " AND ".join(f"({c} IS NOT NULL OR s_{c} > CAST(0.2 AS DOUBLE))" for c in ALL_COLUMNS)
    + ")\n"
)


def levelled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings with the eight level columns added.

    A measure or flag that cleaning dropped as mostly NULL has NULL levels and no items.
    """
    cleaned = cleaned_listings(spark, data_dir)
    needed = (*ops.LEVEL_COLUMNS, *ops.ITEM_FLAGS, "rating_average", "_score")
    dropped = {c: F.lit(None).cast(LISTINGS_SCHEMA[c].dataType) for c in needed if c not in cleaned.columns}
    return ops.add_levels(cleaned.withColumns(dropped) if dropped else cleaned)


def listing_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-width levels of seven measures and the score level, per cleaned listing."""
    levelled = levelled_listings(spark, data_dir)
    return levelled.select("_id", *[f"{c}_category" for c in ops.LEVEL_COLUMNS], "score_category")


def _level_sql(c: str) -> str:
    whens = " ".join(
        f"WHEN {c} < lo_{c} + CAST({i} AS DOUBLE) * w_{c} THEN '{label}'"
        for i, label in enumerate(ops.LEVEL_LABELS[:-1], start=1)
    )
    return f"CASE WHEN {c} IS NULL THEN NULL {whens} ELSE '{ops.LEVEL_LABELS[-1]}' END AS {c}_category"


LEVELLED_ROWS_SQL = (
    CLEANED_ROWS_SQL
    + ", bounds AS (SELECT "
    + ", ".join(
        f"CAST(min({c}) AS DOUBLE) AS lo_{c}, (CAST(max({c}) AS DOUBLE) - CAST(min({c}) AS DOUBLE)) / CAST(5 AS DOUBLE) AS w_{c}"
        for c in ops.LEVEL_COLUMNS
    )
    + " FROM cleaned)\n, levelled AS (SELECT cleaned.*, "
    + ", ".join(_level_sql(c) for c in ops.LEVEL_COLUMNS)
    + ", CASE WHEN _score IS NULL THEN NULL WHEN _score < 150 THEN 'Low' WHEN _score < 300 THEN 'Medium' ELSE 'High' END"
    + " AS score_category FROM cleaned CROSS JOIN bounds)\n"
)

LISTING_LEVELS_SQL = (
    LEVELLED_ROWS_SQL
    + "SELECT _id, "
    + ", ".join(f"{c}_category" for c in ops.LEVEL_COLUMNS)
    + ", score_category FROM levelled"
)


def listing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned listing as a sorted transaction of column-value items."""
    return ops.transactions(levelled_listings(spark, data_dir))


_ITEMS_SQL = ", ".join(
    [f"'{c}_category_' || {c}_category" for c in ops.LEVEL_COLUMNS]
    + ["'score_category_' || score_category", "'rating_average_' || CAST(CAST(rating_average AS DOUBLE) AS VARCHAR)"]
    + [f"'{f}_' || CAST(CAST({f} AS INTEGER) AS VARCHAR)" for f in ops.ITEM_FLAGS]
)

TRANSACTIONS_SQL = LEVELLED_ROWS_SQL + f", tx AS (SELECT _id, list_sort(list_filter([{_ITEMS_SQL}], lambda x: x IS NOT NULL)) AS items FROM levelled)\n"

LISTING_TRANSACTIONS_SQL = TRANSACTIONS_SQL + "SELECT _id, items FROM tx"


def listing_value_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned listing as an array of its values written as text."""
    return ops.value_arrays(cleaned_listings(spark, data_dir))


def string_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes of the values of the low-cardinality string columns."""
    listings = read_listings(spark, data_dir)
    kept = [r.column_name for r in clean.high_cardinality_decisions(listings).where("kept").collect()]
    if not kept:
        return spark.createDataFrame([], "column_name string, value string, rows bigint, index int")
    return ops.string_index_levels(listings, kept)


_KEPT_STRINGS_SQL = "SELECT column_name FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {null_share_sql(c)} AS share, greatest(count(DISTINCT {c}), 1) AS d FROM listings"
    for c in STRING_COLUMNS
) + ") WHERE share <= CAST(0.2 AS DOUBLE) AND d <= 10"

STRING_INDEX_LEVELS_SQL = (
    "WITH freq AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS \"rows\" FROM listings "
        f"WHERE {c} IS NOT NULL GROUP BY 2"
        for c in STRING_COLUMNS
    )
    + f")\nSELECT column_name, value, \"rows\", CAST(row_number() OVER (PARTITION BY column_name ORDER BY \"rows\" DESC, value) - 1 AS INTEGER) AS index\n"
    f"FROM freq WHERE column_name IN ({_KEPT_STRINGS_SQL})"
)


def status_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot indicators of the listing status title, by frequency index."""
    return ops.one_hot(read_listings(spark, data_dir), "status_title", min_levels=STATUS_LEVELS)


STATUS_ONE_HOT_SQL = """
WITH idx AS (
    SELECT status_title, row_number() OVER (ORDER BY count(*) DESC, status_title) - 1 AS i
    FROM listings WHERE status_title IS NOT NULL GROUP BY status_title)
SELECT l._id,
       CASE WHEN idx.i = 0 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS status_title_0,
       CASE WHEN idx.i = 1 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS status_title_1,
       CASE WHEN idx.i = 2 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS status_title_2
FROM listings l LEFT JOIN idx ON l.status_title = idx.status_title
"""


def seeded_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing row assigned to train (80%) or test (20%) with seed 42; writes a table of the split sizes."""
    listings = read_listings(spark, data_dir).select("_id")
    split = ops.with_split(listings, SPLIT_WEIGHTS, SPLIT_NAMES, SPLIT_SEED)
    out = write_and_reload(split, "seeded_split")
    write_table(out.groupBy("split").count(), "seeded_split_sizes")
    return out


def labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, class label, three features) of listings with a score; NULL features take the median."""
    listings = read_listings(spark, data_dir)
    fill = clean.fit_median_fill(listings, ops.FEATURES)
    return ops.labelled(listings, fill.values)


# ------------------------------------------------------- train-only imputation


def score_rows(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("_score").isNotNull())


def train_test_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mode fills fitted on the training split only; writes filled train and test."""
    listings = read_listings(spark, data_dir)
    split = ops.with_split(score_rows(listings), SPLIT_WEIGHTS, SPLIT_NAMES, SPLIT_SEED)
    path = write_table(split, "score_split")
    split = spark.read.parquet(path)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")

    medians = clean.fit_median_fill(train, MEDIAN_FILL_COLUMNS)
    strings_bools = columns_of(train, "string", "boolean")
    shares = {r.column_name: r.null_share for r in clean.null_shares(train, strings_bools).collect()}
    mode_cols = [c for c in strings_bools if shares[c] is not None and shares[c] <= clean.MAX_NULL_SHARE]
    modes = clean.fit_mode_fill(train, mode_cols)

    filled_train = modes.transform(medians.transform(train))
    filled_test = modes.transform(medians.transform(test))
    write_table(filled_train, "imputed_train")
    test_path = write_table(filled_test, "imputed_test")
    filled_test = spark.read.parquet(test_path)

    cols = list(MEDIAN_FILL_COLUMNS) + mode_cols
    fill_text = {c: (None if medians.values[c] is None else str(medians.values[c])) for c in MEDIAN_FILL_COLUMNS}
    fill_text.update(modes.values)
    counts = (
        train.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).collect()[0],
        test.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).collect()[0],
        filled_test.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).collect()[0],
    )
    rows = [(c, fill_text[c], int(counts[0][c]), int(counts[1][c]), int(counts[2][c])) for c in cols]
    return spark.createDataFrame(
        rows, "column_name string, fill_value string, train_nulls bigint, test_nulls bigint, test_nulls_after bigint"
    )


# Keys, codes that repeat a title, and links: no features of a model.
NOT_FEATURES = (
    "_id",
    "categoryId",
    "new_categoryId",
    "status_id",
    "photo_MEDIUM",
    "photo_SMALL",
    "vendor_id",
    "vendor_identifier",
    "vendor_owner_id",
    "vendor_cityId",
    "vendor_provinceId",
    "vendor_status_id",
    "vendor_statusId",
    "_score",
)


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored listings as encoded train and test rows: _id, split, label, features.

    A listing's side depends on its ``_id`` alone, and columns, fills and text
    values are learned from the training side, so other test rows never change
    a training row. The rows of each side, the encoder (a row per feature with
    its name and fill value) and the number of NULLs left are written as tables.
    """
    side = ops.split_by_key("_id", SPLIT_WEIGHTS, SPLIT_NAMES, SPLIT_SEED)
    scored = read_listings(spark, data_dir).where(F.col("_score").isNotNull()).withColumn("split", side)
    train = scored.where(F.col("split") == "train")
    encoder = encoding.fit_encoder(train.drop("split"), NOT_FEATURES)
    write_table(encoder.table(spark), "model_encoder")
    encoded = scored.select("_id", "split", F.col("_score").alias("label"), encoder.vector().alias("features"))
    sides = [write_and_reload(encoded.where(F.col("split") == name), f"model_{name}") for name in SPLIT_NAMES]
    rows = sides[0].unionByName(sides[1])
    left = F.sum(F.size(F.filter("features", lambda x: x.isNull())))
    write_table(rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), left.alias("nulls_left")), "model_nulls_left")
    return rows
