"""Insight jobs over prepared listings: what drives a listing's score.

Every job reads the listings, prepares them (converted money, valid discount)
and returns a summary. The ``*_SQL`` constants state the same result in SQL
over a ``listings`` table, for cross-checking in another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.operators import insights as ops
from bazaarlens.plans.common import PREPARED_ROWS_SQL, load_prepared
from bazaarlens.sources.listings import read_category_labels, read_listings


def score_by_discount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which 10-point discount band has the highest mean score."""
    return ops.score_by_discount_band(load_prepared(spark, data_dir))


SCORE_BY_DISCOUNT_BAND_SQL = PREPARED_ROWS_SQL + """
SELECT CAST(floor(discount / 10) AS BIGINT) AS discount_band,
       count(*) AS listings,
       avg(_score) AS avg_score,
       (CAST(floor(discount / 10) AS BIGINT) + CAST(0.5 AS DOUBLE)) * CAST(10 AS DOUBLE) AS band_center
FROM prepared GROUP BY 1
"""


def score_by_price_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per equal-width bin of converted price."""
    return ops.score_by_price_bin(load_prepared(spark, data_dir))


def _floor_bin_sql(value: str, n: int, aggs: str, rows: str = "prepared", where: str = "") -> str:
    """Equal-width floor bins of ``value`` in SQL with the given aggregates."""
    return f"""
, src AS (SELECT * FROM {rows} {where})
, bounds AS (SELECT min({value}) AS lo, (max({value}) - min({value})) / CAST({n} AS DOUBLE) AS w FROM src)
, binned AS (
    SELECT src.*, bounds.lo, bounds.w,
           CAST(CASE WHEN bounds.w <> 0 THEN floor(({value} - bounds.lo) / bounds.w) END AS BIGINT) AS bin
    FROM src CROSS JOIN bounds)
SELECT bin, {aggs}, lo + (bin + CAST(0.5 AS DOUBLE)) * w AS bin_center
FROM binned GROUP BY bin, lo, w
"""


SCORE_BY_PRICE_BIN_SQL = PREPARED_ROWS_SQL + _floor_bin_sql(
    "price", 10, "count(*) AS listings, avg(_score) AS avg_score"
)


def score_by_price_bin_right_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per right-closed price interval on ten evenly spaced edges."""
    return ops.score_by_price_bin_right_closed(load_prepared(spark, data_dir))


def _right_closed_sql(
    value: str,
    n: int,
    aggs: str = "count(*) AS listings, avg(_score) AS avg_score",
    out: str = "coalesce(per_bin.listings, 0) AS listings, per_bin.avg_score",
) -> str:
    whens = " ".join(
        f"WHEN {value} <= {'hi' if b + 1 == n else f'lo + CAST({b + 1} AS DOUBLE) * w'} THEN {b}" for b in range(n)
    )
    return f"""
, bounds AS (SELECT min({value}) AS lo, max({value}) AS hi,
                    (max({value}) - min({value})) / CAST({n} AS DOUBLE) AS w FROM prepared)
, binned AS (
    SELECT p.*, CASE WHEN {value} IS NULL OR {value} <= lo THEN NULL {whens} END AS bin
    FROM prepared p CROSS JOIN bounds)
, per_bin AS (SELECT bin, {aggs} FROM binned WHERE bin IS NOT NULL GROUP BY bin)
, grid AS (
    SELECT CAST(g.range AS INTEGER) AS bin,
           CASE WHEN g.range = 0 THEN lo ELSE lo + CAST(g.range AS DOUBLE) * w END AS lower,
           CASE WHEN g.range = {n - 1} THEN hi ELSE lo + CAST(g.range + 1 AS DOUBLE) * w END AS upper
    FROM range(0, {n}) g CROSS JOIN bounds)
SELECT grid.bin, lower, upper, (lower + upper) / CAST(2 AS DOUBLE) AS bin_center,
       {out}
FROM grid LEFT JOIN per_bin ON grid.bin = per_bin.bin
"""


SCORE_BY_PRICE_BIN_RIGHT_CLOSED_SQL = PREPARED_ROWS_SQL + _right_closed_sql("price", 10)


def score_by_free_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics with and without free shipping."""
    return ops.measure_by_flag(load_prepared(spark, data_dir), "isFreeShipping")


def score_by_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics with and without size or colour variations."""
    return ops.measure_by_flag(load_prepared(spark, data_dir), "has_variation")


def score_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics with and without delivery."""
    return ops.measure_by_flag(load_prepared(spark, data_dir), "has_delivery")


def weight_by_free_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight statistics (median of weight) with and without free shipping."""
    return ops.measure_by_flag(load_prepared(spark, data_dir), "isFreeShipping", "weight", "weight")


def price_by_free_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted price statistics with and without free shipping."""
    return ops.price_by_free_shipping(load_prepared(spark, data_dir))


PRICE_BY_FREE_SHIPPING_SQL = PREPARED_ROWS_SQL + """
SELECT isFreeShipping, count(*) AS listings, avg(price) AS avg_price, stddev_samp(price) AS stddev_price
FROM prepared GROUP BY isFreeShipping
"""


def vendor_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics and consistency per vendor with more than ten listings."""
    return ops.vendor_score_stats(load_prepared(spark, data_dir))


VENDOR_SCORE_STATS_BODY = """
, vendor_stats AS (
    SELECT vendor_id, vendor_name, count(*) AS listings, avg(_score) AS avg_score,
           stddev_samp(_score) AS stddev_score, min(_score) AS min_score, max(_score) AS max_score,
           CASE WHEN stddev_samp(_score) <> 0 THEN 1 / stddev_samp(_score) END AS consistency
    FROM prepared GROUP BY vendor_id, vendor_name HAVING count(*) > 10)
"""

VENDOR_SCORE_STATS_SQL = PREPARED_ROWS_SQL + VENDOR_SCORE_STATS_BODY + "SELECT * FROM vendor_stats"


def city_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics and vendor count per city with at least ten listings."""
    return ops.city_score_stats(load_prepared(spark, data_dir))


CITY_SCORE_STATS_BODY = """
, city_stats AS (
    SELECT vendor_cityId, vendor_owner_city, avg(_score) AS avg_score, count(DISTINCT vendor_id) AS vendors,
           count(*) AS listings, stddev_samp(_score) AS stddev_score
    FROM prepared GROUP BY vendor_cityId, vendor_owner_city HAVING count(*) >= 10)
"""

CITY_SCORE_STATS_SQL = PREPARED_ROWS_SQL + CITY_SCORE_STATS_BODY + "SELECT * FROM city_stats"


def vendor_bayesian_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayesian-adjusted mean rating per vendor with more than 100 ratings."""
    return ops.vendor_bayesian_rating(load_prepared(spark, data_dir))


VENDOR_BAYESIAN_RATING_BODY = """
, overall AS (SELECT avg(rating_average) AS g FROM prepared)
, vendors AS (
    SELECT vendor_id, vendor_name, avg(rating_average) AS avg_rating, CAST(sum(rating_count) AS BIGINT) AS total_ratings
    FROM prepared GROUP BY vendor_id, vendor_name)
, bayes AS (
    SELECT vendor_id, vendor_name, avg_rating, total_ratings,
           (avg_rating * total_ratings + g * CAST(100 AS DOUBLE)) / (total_ratings + 100) AS adjusted_rating
    FROM vendors CROSS JOIN overall WHERE total_ratings > 100)
"""

VENDOR_BAYESIAN_RATING_SQL = PREPARED_ROWS_SQL + VENDOR_BAYESIAN_RATING_BODY + "SELECT * FROM bayes"


def score_by_rating_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics for whole-number average ratings 0 to 5."""
    return ops.score_by_rating_value(load_prepared(spark, data_dir))


SCORE_BY_RATING_VALUE_SQL = PREPARED_ROWS_SQL + """
SELECT rating_average, count(*) AS listings, avg(_score) AS avg_score, stddev_samp(_score) AS stddev_score
FROM prepared WHERE rating_average IN (0, 1, 2, 3, 4, 5) GROUP BY rating_average
"""


def active_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and spread of sales and score of listings that sold."""
    return ops.active_sales_summary(load_prepared(spark, data_dir))


ACTIVE_SALES_SUMMARY_SQL = PREPARED_ROWS_SQL + """
SELECT count(*) AS listings, avg(sales_count_week) AS avg_sales, stddev_samp(sales_count_week) AS stddev_sales,
       avg(_score) AS avg_score, stddev_samp(_score) AS stddev_score
FROM prepared WHERE sales_count_week > 0
"""


def score_by_sales_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and sales per equal-width bin of weekly sales, among listings that sold."""
    return ops.score_by_sales_bin(load_prepared(spark, data_dir))


SCORE_BY_SALES_BIN_BODY = _floor_bin_sql(
    "sales_count_week",
    10,
    "avg(_score) AS avg_score, count(*) AS listings, avg(sales_count_week) AS avg_sales",
    where="WHERE sales_count_week > 0",
)

SCORE_BY_SALES_BIN_SQL = PREPARED_ROWS_SQL + SCORE_BY_SALES_BIN_BODY


def national_threshold_by_price_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nationwide free-shipping threshold per price bin."""
    return ops.threshold_by_bin(load_prepared(spark, data_dir), "price", "vendor_freeShippingToIran")


NATIONAL_THRESHOLD_BY_PRICE_BIN_SQL = PREPARED_ROWS_SQL + _floor_bin_sql(
    "price", 10, "avg(vendor_freeShippingToIran) AS avg_threshold, count(*) AS listings"
)


def city_threshold_by_price_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean same-city free-shipping threshold per price bin."""
    return ops.threshold_by_bin(load_prepared(spark, data_dir), "price", "vendor_freeShippingToSameCity")


CITY_THRESHOLD_BY_PRICE_BIN_SQL = PREPARED_ROWS_SQL + _floor_bin_sql(
    "price", 10, "avg(vendor_freeShippingToSameCity) AS avg_threshold, count(*) AS listings"
)


def national_by_city_threshold_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nationwide threshold per bin of the same-city threshold."""
    return ops.threshold_by_bin(
        load_prepared(spark, data_dir), "vendor_freeShippingToSameCity", "vendor_freeShippingToIran"
    )


NATIONAL_BY_CITY_THRESHOLD_BIN_SQL = PREPARED_ROWS_SQL + _floor_bin_sql(
    "vendor_freeShippingToSameCity", 10, "avg(vendor_freeShippingToIran) AS avg_threshold, count(*) AS listings"
)


def delivery_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing delivery against vendor delivery, long form."""
    return ops.delivery_crosstab(load_prepared(spark, data_dir))


DELIVERY_CROSSTAB_SQL = PREPARED_ROWS_SQL + """
SELECT has_delivery, vendor_has_delivery, count(*) AS listings FROM prepared GROUP BY 1, 2
"""


def media_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score by photo and video presence, averaged over product names."""
    return ops.media_impact(load_prepared(spark, data_dir))


MEDIA_IMPACT_SQL = PREPARED_ROWS_SQL + """
, flagged AS (
    SELECT name, _id, _score, (photo_MEDIUM IS NOT NULL OR photo_SMALL IS NOT NULL) AS has_photo,
           video_ORIGINAL IS NOT NULL AS has_video FROM prepared)
, per_name AS (
    SELECT name, first(has_photo ORDER BY _id, has_photo, has_video) AS has_photo,
           first(has_video ORDER BY _id, has_photo, has_video) AS has_video, avg(_score) AS name_score
    FROM flagged GROUP BY name)
SELECT has_photo, has_video, avg(name_score) AS avg_score, count(name) AS names FROM per_name GROUP BY 1, 2
"""


def flag_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics across every listing flag at once."""
    return ops.flag_score_comparison(load_prepared(spark, data_dir))


FLAG_SCORE_COMPARISON_SQL = PREPARED_ROWS_SQL + ", overall AS (SELECT avg(_score) AS s FROM prepared)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{flag}' AS flag, {flag} AS value, count(*) AS listings, avg(_score) AS avg_score,
       stddev_samp(_score) AS stddev_score, avg(_score) / any_value(overall.s) AS lift
FROM prepared CROSS JOIN overall GROUP BY {flag}"""
    for flag in ops.LISTING_FLAGS
)


def category_label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per category title with its English label where one exists."""
    return ops.category_label_lookup(read_listings(spark, data_dir), read_category_labels(spark, data_dir))


CATEGORY_LABEL_LOOKUP_SQL = """
SELECT l.categoryTitle, coalesce(c.label_en, l.categoryTitle) AS label, l.listings
FROM (SELECT categoryTitle, count(*) AS listings FROM listings GROUP BY categoryTitle) l
LEFT JOIN category_labels c ON l.categoryTitle = c.category_title
"""



def delivery_crosstab_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing delivery (rows) against vendor delivery (columns true, false and NULL), pivoted."""
    return ops.delivery_crosstab(load_prepared(spark, data_dir), wide=True)


DELIVERY_CROSSTAB_WIDE_SQL = PREPARED_ROWS_SQL + """
SELECT has_delivery,
       count(*) FILTER (WHERE vendor_has_delivery) AS vendor_delivery,
       count(*) FILTER (WHERE NOT vendor_has_delivery) AS vendor_no_delivery,
       count(*) FILTER (WHERE vendor_has_delivery IS NULL) AS vendor_unknown
FROM prepared GROUP BY has_delivery
"""


def national_threshold_by_price_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nationwide free-shipping threshold per right-closed price interval (ten even intervals)."""
    return ops.threshold_by_bin(load_prepared(spark, data_dir), "price", "vendor_freeShippingToIran", bins="right_closed")


def city_threshold_by_price_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean same-city free-shipping threshold per right-closed price interval."""
    return ops.threshold_by_bin(
        load_prepared(spark, data_dir), "price", "vendor_freeShippingToSameCity", bins="right_closed"
    )


def national_by_city_threshold_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nationwide threshold per right-closed interval of the same-city threshold."""
    return ops.threshold_by_bin(
        load_prepared(spark, data_dir), "vendor_freeShippingToSameCity", "vendor_freeShippingToIran", bins="right_closed"
    )


def _interval_sql(value: str, threshold: str) -> str:
    return PREPARED_ROWS_SQL + _right_closed_sql(
        value,
        10,
        f"avg({threshold}) AS avg_threshold, count({threshold}) AS listings",
        "per_bin.avg_threshold, coalesce(per_bin.listings, 0) AS listings",
    )


NATIONAL_THRESHOLD_BY_PRICE_INTERVAL_SQL = _interval_sql("price", "vendor_freeShippingToIran")
CITY_THRESHOLD_BY_PRICE_INTERVAL_SQL = _interval_sql("price", "vendor_freeShippingToSameCity")
NATIONAL_BY_CITY_THRESHOLD_INTERVAL_SQL = _interval_sql("vendor_freeShippingToSameCity", "vendor_freeShippingToIran")
