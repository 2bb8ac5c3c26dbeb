"""Market jobs: prices of products, vendors and their rivals, advice on listings, and repeats in the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.operators import market as ops
from bazaarlens.operators.similar import similar_prices
from bazaarlens.session import write_and_reload, write_table
from bazaarlens.sources.listings import LISTINGS_SCHEMA, read_listings

# What a later crawl of the same listing may change.
CRAWLED = ("sales_count_week", "stock", "_score")


def product_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each vendor asks for a product, with the lowest and median price and the vendor's rank."""
    return ops.product_prices(read_listings(spark, data_dir))


PRODUCT_PRICE_COMPARISON_SQL = f"""
WITH priced AS (
    SELECT trim(regexp_replace(translate(lower(name), '{ops.ARABIC_LETTERS}', '{ops.PERSIAN_LETTERS}'), '{ops.WORD_GAPS}', ' ', 'g')) AS product,
           vendor_id, price
    FROM listings WHERE price > 0 AND name IS NOT NULL)
, offers AS (SELECT product, vendor_id, min(price) AS price FROM priced WHERE product <> '' GROUP BY ALL)
SELECT product, vendor_id, price, count(*) OVER p AS vendors, min(price) OVER p AS lowest_price, median(price) OVER p AS median_price,
       rank() OVER (PARTITION BY product ORDER BY price) AS price_rank
FROM offers WINDOW p AS (PARTITION BY product) QUALIFY vendors > 1
"""


def vendor_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, price and share of weekly sales of each vendor in each category, next to its rivals'."""
    return ops.vendor_market(read_listings(spark, data_dir))


VENDOR_MARKET_REPORT_SQL = """
WITH own AS (SELECT DISTINCT vendor_id, categoryId FROM listings)
SELECT o.vendor_id, o.categoryId,
       count(*) FILTER (WHERE l.vendor_id = o.vendor_id) AS listings,
       avg(_score) FILTER (WHERE l.vendor_id = o.vendor_id) AS avg_score,
       avg(_score) FILTER (WHERE l.vendor_id <> o.vendor_id) AS rival_avg_score,
       avg(price) FILTER (WHERE l.vendor_id = o.vendor_id) AS avg_price,
       avg(price) FILTER (WHERE l.vendor_id <> o.vendor_id) AS rival_avg_price,
       coalesce(sum(sales_count_week) FILTER (WHERE l.vendor_id = o.vendor_id), 0) / nullif(sum(sales_count_week), 0) AS sales_share
FROM own o JOIN listings l ON o.categoryId IS NOT DISTINCT FROM l.categoryId
GROUP BY o.vendor_id, o.categoryId
"""


def listing_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows of the export: exact repeats, later crawls of a listing, and conflicting rows of one _id."""
    return ops.repeat_kinds(read_listings(spark, data_dir), "_id", CRAWLED)


_FIXED = ", ".join(c for c in LISTINGS_SCHEMA.names if c not in CRAWLED)
LISTING_REPEAT_REPORT_SQL = f"""
WITH whole AS (SELECT *, count(*) AS m FROM listings GROUP BY ALL)
, versions AS (SELECT {_FIXED}, sum(m) AS m, count(*) AS d FROM whole GROUP BY {_FIXED})
, ids AS (SELECT _id, sum(m) AS m, sum(d) AS d, count(*) AS g FROM versions GROUP BY _id)
SELECT 'exact_repeat' AS kind, CAST(sum(m - d) AS BIGINT) AS surplus_rows, count(*) FILTER (WHERE m > d) AS listings FROM ids
UNION ALL SELECT 'recrawl', CAST(sum(d - g) AS BIGINT), count(*) FILTER (WHERE d > g) FROM ids
UNION ALL SELECT 'conflict', CAST(sum(g - 1) AS BIGINT), count(*) FILTER (WHERE g > 1) FROM ids
"""


VENDOR_ATTRIBUTES = tuple(c for c in LISTINGS_SCHEMA.names if c.startswith("vendor_") and c != "vendor_id")


def vendor_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per vendor, with the attributes on which its listings disagree.

    Both halves of the flat export are written as tables: the vendors, and the
    listings with ``vendor_id`` as their only vendor column.
    """
    listings = read_listings(spark, data_dir)
    write_table(listings.drop(*VENDOR_ATTRIBUTES), "vendor_listings")
    return write_and_reload(ops.vendor_table(listings, "vendor_id", VENDOR_ATTRIBUTES), "vendors")


_SETTLED = "".join(
    f"""
, settled_{c} AS (
    SELECT vendor_id, first({c} ORDER BY n DESC, {c}) AS {c}, count(*) AS n
    FROM (SELECT vendor_id, {c}, count(*) AS n FROM listings WHERE {c} IS NOT NULL GROUP BY ALL) GROUP BY vendor_id)"""
    for c in VENDOR_ATTRIBUTES
)
VENDOR_MASTER_TABLE_SQL = f"""
WITH vendors AS (SELECT vendor_id, count(*) AS listings FROM listings GROUP BY vendor_id){_SETTLED}
SELECT vendor_id, {", ".join(VENDOR_ATTRIBUTES)}, listings,
       list_filter([{", ".join(f"CASE WHEN settled_{c}.n > 1 THEN '{c}' END" for c in VENDOR_ATTRIBUTES)}], lambda x: x IS NOT NULL) AS conflicts
FROM vendors {" ".join(f"LEFT JOIN settled_{c} USING (vendor_id)" for c in VENDOR_ATTRIBUTES)}
"""


def title_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of product titles with the score of their listings, and how far it lies above the category's usual one."""
    return ops.title_words(read_listings(spark, data_dir))


TITLE_WORD_SCORES_SQL = f"""
WITH scored AS (
    SELECT vendor_id, _score, _score - avg(_score) OVER (PARTITION BY categoryId) AS lift,
           trim(regexp_replace(translate(lower(name), '{ops.ARABIC_LETTERS}', '{ops.PERSIAN_LETTERS}'), '{ops.WORD_GAPS}', ' ', 'g')) AS title
    FROM listings WHERE name IS NOT NULL AND _score IS NOT NULL)
SELECT word, count(*) AS listings, count(DISTINCT vendor_id) AS vendors, avg(_score) AS avg_score, round(avg(lift), 6) + 0.0 AS score_lift
FROM (SELECT *, unnest(list_distinct(string_split(title, ' '))) AS word FROM scored)
WHERE word <> '' GROUP BY word HAVING count(*) >= {ops.LEAST_LISTINGS}
"""


def listing_improvement_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each listing should add first: photo, video, variation, delivery or free shipping."""
    return ops.listing_advice(read_listings(spark, data_dir))


_FLAGS = {
    "delivery": "has_delivery",
    "free_shipping": "isFreeShipping",
    "photo": "(photo_MEDIUM IS NOT NULL OR photo_SMALL IS NOT NULL)",
    "variation": "has_variation",
    "video": "(video_ORIGINAL IS NOT NULL)",
}
_GAINS = " UNION ALL ".join(
    f"""SELECT categoryId, '{name}' AS advice, round(avg(_score) FILTER ({flag}) - avg(_score) FILTER (NOT {flag}), 6) AS gain
    FROM listings GROUP BY categoryId HAVING least(count(_score) FILTER ({flag}), count(_score) FILTER (NOT {flag})) >= {ops.LEAST_LISTINGS}"""
    for name, flag in _FLAGS.items()
)
LISTING_IMPROVEMENT_ADVICE_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS place FROM listings)
, gains AS ({_GAINS})
, missing AS ({" UNION ALL ".join(f"SELECT place, categoryId, '{name}' AS advice FROM numbered WHERE NOT {flag}" for name, flag in _FLAGS.items())})
, best AS (
    SELECT place, first(m.advice ORDER BY gain DESC, m.advice) AS advice, max(gain) AS expected_gain
    FROM missing m JOIN gains g ON m.advice = g.advice AND m.categoryId IS NOT DISTINCT FROM g.categoryId
    WHERE gain > 0 GROUP BY place)
SELECT _id, vendor_id, advice, expected_gain FROM numbered LEFT JOIN best USING (place)
"""


def similar_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, how many others have nearly the same title, and the cheapest of them."""
    return similar_prices(read_listings(spark, data_dir))


SIMILAR_PRODUCT_PRICES_SQL = f"""
WITH titles AS (
    SELECT trim(regexp_replace(translate(lower(name), '{ops.ARABIC_LETTERS}', '{ops.PERSIAN_LETTERS}'), '{ops.WORD_GAPS}', ' ', 'g')) AS title, price
    FROM listings WHERE name IS NOT NULL AND price > 0)
, products AS (
    SELECT list_sort(list_distinct(string_split(title, ' '))) AS words, array_to_string(words, ' ') AS product, min(price) AS lowest_price
    FROM titles WHERE title <> '' GROUP BY ALL)
, each AS (SELECT product, len(words) AS n, unnest(words) AS word FROM products)
, matches AS (
    SELECT a.product, b.product AS other FROM each a JOIN each b ON a.word = b.word AND a.product <> b.product AND 5 * b.n >= 4 * a.n AND 5 * a.n >= 4 * b.n
    GROUP BY a.product, b.product, a.n, b.n HAVING 9 * count(*) >= 4 * (a.n + b.n))
SELECT p.product, p.lowest_price, count(*) AS matches, first(o.product ORDER BY o.lowest_price, o.product) AS cheapest_match, min(o.lowest_price) AS cheapest_match_price
FROM matches m JOIN products p ON m.product = p.product JOIN products o ON m.other = o.product GROUP BY p.product, p.lowest_price
"""
