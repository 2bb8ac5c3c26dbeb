"""Vendor comparisons and repeats against SQL, with small tables for the special cases."""

from __future__ import annotations

import random

import pytest

from bazaarlens.operators import market as ops
from bazaarlens.operators import similar
from bazaarlens.operators.similar import similar_prices
from bazaarlens.plans import market as plans
from bazaarlens.sources.listings import read_listings
from tests.conftest import assert_same_rows, newest_table

JOBS = {
    "product_price_comparison": (plans.product_price_comparison, plans.PRODUCT_PRICE_COMPARISON_SQL),
    "vendor_market_report": (plans.vendor_market_report, plans.VENDOR_MARKET_REPORT_SQL),
    "listing_repeat_report": (plans.listing_repeat_report, plans.LISTING_REPEAT_REPORT_SQL),
    "similar_product_prices": (plans.similar_product_prices, plans.SIMILAR_PRODUCT_PRICES_SQL),
    "vendor_master_table": (plans.vendor_master_table, plans.VENDOR_MASTER_TABLE_SQL),
    "title_word_scores": (plans.title_word_scores, plans.TITLE_WORD_SCORES_SQL),
    "listing_improvement_advice": (plans.listing_improvement_advice, plans.LISTING_IMPROVEMENT_ADVICE_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, odd, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, odd), odd, sql)
    assert_same_rows(job(spark, sf001), sf001, sql, rel=1e-7)


def test_spelling_variants_are_one_product(spark):
    # made-up titles: Arabic and Persian letters, case, spaces and a zero-width non-joiner
    titles = ["كيف  Red", " کیف red ", "کیف‌RED", "کیف red", "کیفred", "", " ‌ "]
    rows = [(t, i, float(i + 1)) for i, t in enumerate(titles)] + [(None, 9, 1.0), ("کیف red", 0, 9.0), ("کیف red", 8, 0.0)]
    found = ops.product_prices(spark.createDataFrame(rows, "name string, vendor_id long, price double")).orderBy("vendor_id").collect()
    assert {r.product for r in found} == {"کیف red"}
    assert [(r.vendor_id, r.price, r.price_rank, r.vendors, r.lowest_price, r.median_price) for r in found] == [
        (i, i + 1.0, i + 1, 4, 1.0, 2.5) for i in range(4)
    ]


def test_ranks_and_medians_across_price_bands(spark):
    prices = [5.0, 5.0, 5.01, 700.0, 700.0, 1e9, 0.01]
    rows = [("x", i, p) for i, p in enumerate(prices)] + [("x", 0, 5.5)]
    found = ops.product_prices(spark.createDataFrame(rows, "name string, vendor_id long, price double")).collect()
    assert {r.vendor_id: r.price_rank for r in found} == {i: 1 + sum(q < p for q in prices) for i, p in enumerate(prices)}
    assert {(r.median_price, r.lowest_price, r.vendors) for r in found} == {(5.01, 0.01, 7)}


def test_kinds_of_repeats(spark):
    rows = [(1, "a", 5), (1, "a", 5), (1, "a", 6), (2, None, None), (2, None, None), (3, "b", 1), (3, "c", 1), (4, "d", 1)]
    kinds = ops.repeat_kinds(spark.createDataFrame(rows, "_id long, name string, stock int"), "_id", ["stock"])
    assert {r.kind: (r.surplus_rows, r.listings) for r in kinds.collect()} == {"exact_repeat": (2, 2), "recrawl": (1, 1), "conflict": (1, 1)}


def test_vendor_attributes_are_settled_one_by_one(spark):
    # made-up vendors
    rows = [(1, "b", 9, True), (1, "a", 9, False), (1, None, 10, None), (1, None, None, None), (2, None, None, None), (3, "x", 2, True), (3, "x ", 2, True), (3, "x ", 2, True)]
    schema = "vendor_id long, name string, city int, delivery boolean"
    found = {r.vendor_id: tuple(r)[1:] for r in ops.vendor_table(spark.createDataFrame(rows, schema), "vendor_id", ["name", "city", "delivery"]).collect()}
    assert found == {
        1: ("a", 9, False, 4, ["name", "city", "delivery"]),
        2: (None, None, None, 1, []),
        3: ("x ", 2, True, 3, ["name"]),
    }


def test_both_halves_of_the_export_are_written(spark, odd):
    vendors = plans.vendor_master_table(spark, odd)
    rows = newest_table(spark, "vendor_listings")
    assert [c for c in rows.columns if c.startswith("vendor_")] == ["vendor_id"]
    assert vendors.agg({"listings": "sum"}).first()[0] == rows.count() == read_listings(spark, odd).count()


def test_a_word_on_every_row_lifts_nothing(spark):
    # made-up titles
    rows = [("Blue cup blue" if i % 2 else "CUP", i % 3, None if i % 5 else 1, 10.0 + i) for i in range(30)] + [("", 9, 1, 500.0), (None, 9, 1, 900.0)]
    found = {r.word: r for r in ops.title_words(spark.createDataFrame(rows[:30], "name string, vendor_id long, categoryId int, _score double")).collect()}
    assert (found["cup"].listings, found["cup"].vendors, found["cup"].score_lift) == (30, 3, 0.0)
    assert found["blue"].listings == 15
    with_empty = {r.word: r for r in ops.title_words(spark.createDataFrame(rows, "name string, vendor_id long, categoryId int, _score double")).collect()}
    assert with_empty["cup"].listings == 30 and with_empty["cup"].score_lift < -10


def test_advice_takes_the_largest_gain_and_the_first_of_equals(spark):
    # made-up listings: variation and video come together, so their gains are equal
    schema = "_id long, vendor_id long, categoryId int, photo_MEDIUM string, photo_SMALL string, video_ORIGINAL string, has_variation boolean, has_delivery boolean, isFreeShipping boolean, _score double"
    rows = [(i, 1, None, "p", None, "v" if i % 2 else None, i % 2 == 1, None, i < 9, 50.0 + 20 * (i % 2)) for i in range(40)]
    found = {r._id: (r.advice, r.expected_gain) for r in ops.listing_advice(spark.createDataFrame(rows, schema)).collect()}
    assert found == {i: (None, None) if i % 2 else ("variation", 20.0) for i in range(40)}


def test_long_titles_with_stock_phrases_are_counted_without_pairs(spark, monkeypatch):
    # made-up titles: own words beside all or most of a shared text, and one title of own words only
    r = random.Random(5)
    stock = [f"s{i:02}" for i in range(18)]
    rows = [(" ".join(stock[r.choice((0, 0, 1)) :] + r.sample("abcdefgh", r.randint(1, 6))), float(r.randint(1, 9))) for _ in range(150)]
    rows += [(" ".join(f"x{i}" for i in range(size)), 5.0) for size in (15, 16)]
    lowest: dict = {}
    for title, price in rows:
        key = " ".join(sorted(title.split()))
        lowest[key] = min(price, lowest.get(key, price))
    expected = {}
    for p in lowest:
        a = set(p.split())
        near = [(lowest[q], q) for q in lowest if q != p and 5 * len(a & set(q.split())) >= 4 * len(a | set(q.split()))]
        if near:
            expected[p] = (lowest[p], len(near), min(near)[1], min(near)[0])

    compared = []

    def watched(titles):
        compared.append(titles.where("not few").count())
        return whole(titles)

    whole = similar._compared
    monkeypatch.setattr(similar, "_compared", watched)
    found = similar_prices(spark.createDataFrame(rows, "name string, price double")).collect()
    assert {r.product: tuple(r)[1:] for r in found} == expected and len(found) == len(expected) > 100
    assert compared == [2]


def test_titles_of_all_lengths_match_as_in_a_plain_comparison(spark):
    # made-up titles: each starts from a shared one and loses and gains some words
    r = random.Random(4)
    rows = []
    for size in (1, 4, 5, 8, 9, 10, 12, 13, 14, 15, 16, 20, 26):
        shared = [f"w{i}" for i in range(size)]
        for _ in range(14):
            own = r.sample(shared, size - r.randint(0, min(size - 1, size // 6 + 1))) + r.choices("abcdefgh", k=r.randint(0, size // 6 + 1))
            r.shuffle(own)
            rows.append((" ".join(own), float(r.randint(1, 9))))
    lowest: dict = {}
    for title, price in rows:
        key = " ".join(sorted(set(title.split())))
        lowest[key] = min(price, lowest.get(key, price))
    expected = {}
    for p in lowest:
        a = set(p.split())
        near = [(lowest[q], q) for q in lowest if q != p and 5 * len(a & set(q.split())) >= 4 * len(a | set(q.split()))]
        if near:
            expected[p] = (lowest[p], len(near), min(near)[1], min(near)[0])
    found = similar_prices(spark.createDataFrame(rows, "name string, price double")).collect()
    assert {r.product: tuple(r)[1:] for r in found} == expected
    assert len(found) == len(expected) > 100
