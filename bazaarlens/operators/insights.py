"""Grouped and binned insights over prepared listings.

Each function takes prepared rows (see :func:`bazaarlens.operators.prepare.prepare_listings`)
and returns a small summary DataFrame. Aggregation is partial on the map side,
so a dominant vendor or city is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.operators.summaries import binned_summary, grouped_summary, right_closed_summary, score_stats

# Flags compared side by side by the combined flag report.
LISTING_FLAGS = ("has_delivery", "has_variation", "vendor_has_delivery", "isFreeShipping", "IsAvailable", "IsSaleable")

# Rank accuracy of approximate medians: rank error at most n / 10000.
MEDIAN_ACCURACY = 10000


def score_by_discount_band(prepared: DataFrame, width: float = 10.0) -> DataFrame:
    """Mean score and count per discount band of ``width`` points; 100% is band 10."""
    band = F.floor(F.col("discount") / F.lit(width)).alias("discount_band")
    out = prepared.groupBy(band).agg(
        F.count(F.lit(1)).alias("listings"), F.avg("_score").alias("avg_score")
    )
    return out.withColumn("band_center", (F.col("discount_band") + F.lit(0.5)) * F.lit(width))


def score_by_price_bin(prepared: DataFrame, n: int = 10) -> DataFrame:
    """Mean score and count per equal-width floor bin of converted price."""
    out = binned_summary(
        prepared, "price", n, [F.count(F.lit(1)).alias("listings"), F.avg("_score").alias("avg_score")]
    )
    return out.select("bin", "listings", "avg_score", "bin_center")


def score_by_price_bin_right_closed(prepared: DataFrame, n: int = 10) -> DataFrame:
    """Mean score and count per right-closed price interval, all n intervals."""
    out = right_closed_summary(
        prepared,
        "price",
        n,
        [F.count(F.lit(1)).alias("listings"), F.avg("_score").alias("avg_score")],
        fill={"listings": 0},
    )
    return out.select("bin", "lower", "upper", "bin_center", "listings", "avg_score")


def threshold_by_bin(prepared: DataFrame, bin_on: str, threshold: str, n: int = 10, bins: str = "floor") -> DataFrame:
    """Mean free-shipping ``threshold`` and count per bin of ``bin_on``.

    ``bins='floor'`` uses equal-width floor bins (the maximum in an extra bin);
    ``bins='right_closed'`` uses the n intervals (e_b, e_(b+1)] on even edges,
    where the count is of non-NULL thresholds and all n intervals appear.
    """
    if bins == "right_closed":
        out = right_closed_summary(
            prepared,
            bin_on,
            n,
            [F.avg(threshold).alias("avg_threshold"), F.count(threshold).alias("listings")],
            fill={"listings": 0},
        )
        return out.select("bin", "lower", "upper", "bin_center", "avg_threshold", "listings")
    out = binned_summary(
        prepared, bin_on, n, [F.avg(threshold).alias("avg_threshold"), F.count(F.lit(1)).alias("listings")]
    )
    return out.select("bin", "avg_threshold", "listings", "bin_center")


def score_by_sales_bin(prepared: DataFrame, n: int = 10) -> DataFrame:
    """Over listings that sold: mean score, count and mean sales per sales bin."""
    sold = prepared.where(F.col("sales_count_week") > 0)
    out = binned_summary(
        sold,
        "sales_count_week",
        n,
        [
            F.avg("_score").alias("avg_score"),
            F.count(F.lit(1)).alias("listings"),
            F.avg("sales_count_week").alias("avg_sales"),
        ],
    )
    return out.select("bin", "avg_score", "listings", "avg_sales", "bin_center")


def price_by_weight_bin(kept: DataFrame, n: int = 20) -> DataFrame:
    """Mean price and count per equal-width weight bin over outlier-free rows."""
    out = binned_summary(kept, "weight", n, [F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("listings")])
    return out.select("bin", "avg_price", "listings", "bin_center")


def measure_by_flag(
    prepared: DataFrame, flag: str, measure: str = "_score", prefix: str = "score", median: bool = True
) -> DataFrame:
    """count, mean, sample stddev and (optionally) approximate median per flag value."""
    aggs = score_stats(measure, prefix, MEDIAN_ACCURACY if median else None)
    return grouped_summary(prepared, [flag], aggs)


def price_by_free_shipping(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("isFreeShipping").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.stddev_samp("price").alias("stddev_price"),
    )


def vendor_score_stats(prepared: DataFrame, more_than: int = 10) -> DataFrame:
    """Score statistics per (vendor id, name) with more than ``more_than`` rows."""
    s = F.col("_score")
    stats = prepared.groupBy("vendor_id", "vendor_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(s).alias("avg_score"),
        F.stddev_samp(s).alias("stddev_score"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
    )
    consistency = F.when(F.col("stddev_score") != 0, F.lit(1.0) / F.col("stddev_score"))
    return stats.where(F.col("listings") > more_than).withColumn("consistency", consistency)


def city_score_stats(prepared: DataFrame, min_count: int = 10) -> DataFrame:
    """Score statistics and exact vendor count per vendor city with >= ``min_count`` rows."""
    stats = prepared.groupBy("vendor_cityId", "vendor_owner_city").agg(
        F.avg("_score").alias("avg_score"),
        F.count_distinct("vendor_id").alias("vendors"),
        F.count(F.lit(1)).alias("listings"),
        F.stddev_samp("_score").alias("stddev_score"),
    )
    return stats.where(F.col("listings") >= min_count)


def vendor_bayesian_rating(prepared: DataFrame, m: int = 100) -> DataFrame:
    """(r * v + g * m) / (v + m) per vendor with v > m ratings.

    r is the vendor's mean rating, v its rating count and g the mean rating of
    all prepared rows; unrated listings count as 0 in both means. g is a one-row
    aggregate broadcast to the vendor groups.
    """
    overall = prepared.agg(F.avg("rating_average").alias("_g"))
    vendors = prepared.groupBy("vendor_id", "vendor_name").agg(
        F.avg("rating_average").alias("avg_rating"),
        F.sum("rating_count").cast("bigint").alias("total_ratings"),
    )
    v = F.col("total_ratings")
    adjusted = (F.col("avg_rating") * v + F.col("_g") * F.lit(float(m))) / (v + F.lit(m))
    return (
        vendors.where(v > m)
        .crossJoin(F.broadcast(overall))
        .withColumn("adjusted_rating", adjusted)
        .select("vendor_id", "vendor_name", "avg_rating", "total_ratings", "adjusted_rating")
    )


def score_by_rating_value(prepared: DataFrame, values: Sequence[float] = (0, 1, 2, 3, 4, 5)) -> DataFrame:
    """Score statistics for whole-number ratings only; fractional ratings are left out."""
    rows = prepared.where(F.col("rating_average").isin([float(v) for v in values]))
    return rows.groupBy("rating_average").agg(*score_stats())


def active_sales_summary(prepared: DataFrame) -> DataFrame:
    """One row over listings that sold: count, mean and spread of sales and score."""
    sold = prepared.where(F.col("sales_count_week") > 0)
    return sold.agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("sales_count_week").alias("avg_sales"),
        F.stddev_samp("sales_count_week").alias("stddev_sales"),
        F.avg("_score").alias("avg_score"),
        F.stddev_samp("_score").alias("stddev_score"),
    )


def delivery_crosstab(prepared: DataFrame, wide: bool = False) -> DataFrame:
    """Counts of has_delivery by vendor_has_delivery, long or pivoted."""
    if wide:
        v = F.col("vendor_has_delivery")
        return prepared.groupBy("has_delivery").agg(
            F.count_if(v).alias("vendor_delivery"),
            F.count_if(~v).alias("vendor_no_delivery"),
            F.count_if(v.isNull()).alias("vendor_unknown"),
        )
    return prepared.groupBy("has_delivery", "vendor_has_delivery").agg(F.count(F.lit(1)).alias("listings"))


def media_impact(prepared: DataFrame) -> DataFrame:
    """Mean score by photo and video presence, averaged over product names.

    Step 1 takes, per name, the flags of its row with the smallest ``_id`` (a
    deterministic stand-in for "first row") and the mean score. Step 2 averages
    the name means per flag pair. Both steps are streaming aggregates.
    """
    flags = prepared.select(
        "name",
        "_id",
        "_score",
        (F.col("photo_MEDIUM").isNotNull() | F.col("photo_SMALL").isNotNull()).alias("has_photo"),
        F.col("video_ORIGINAL").isNotNull().alias("has_video"),
    )
    # The id with both flags as its last digit to base 4: the minimum of a number needs no sort.
    packed = F.col("_id").cast("decimal(20,0)") * 4 + F.col("has_photo").cast("int") * 2 + F.col("has_video").cast("int")
    per_name = flags.groupBy("name").agg(F.min(packed).alias("_first"), F.avg("_score").alias("name_score"))
    both = F.pmod("_first", F.lit(4)).cast("int")
    return per_name.groupBy((both >= 2).alias("has_photo"), (both % 2 == 1).alias("has_video")).agg(F.avg("name_score").alias("avg_score"), F.count("name").alias("names"))


def flag_score_comparison(prepared: DataFrame, flags: Sequence[str] = LISTING_FLAGS) -> DataFrame:
    """Score statistics for every flag and value in one pass.

    The flags are unpivoted to (flag, value) so one grouped aggregate covers all
    of them; the overall mean score is a broadcast one-row aggregate.
    """
    stacked = prepared.select(
        "_score",
        F.inline(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("value")) for f in flags])),
    )
    per_value = stacked.groupBy("flag", "value").agg(*score_stats())
    overall = prepared.agg(F.avg("_score").alias("_all"))
    return (
        per_value.crossJoin(F.broadcast(overall))
        .withColumn("lift", F.try_divide(F.col("avg_score"), F.col("_all")))
        .select("flag", "value", "listings", "avg_score", "stddev_score", "lift")
    )


def category_label_lookup(listings: DataFrame, labels: DataFrame) -> DataFrame:
    """Listings per category title with its English label, or the title itself.

    Titles are grouped first, so only one row per distinct title meets the
    lookup; the lookup side is a small table, which Spark broadcasts if its size allows.
    """
    per_title = listings.groupBy("categoryTitle").agg(F.count(F.lit(1)).alias("listings"))
    return translate_titles(per_title, labels, "categoryTitle", "label").select("categoryTitle", "label", "listings")


def translate_titles(df: DataFrame, labels: DataFrame, title: str, out: str) -> DataFrame:
    """Add ``out`` = the English label of ``title`` when the lookup has it, else the title."""
    lookup = labels.select(F.col("category_title").alias("_t"), F.col("label_en").alias("_en"))
    joined = df.join(lookup, F.col(title) == F.col("_t"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_en"), F.col(title))).drop("_t", "_en")
