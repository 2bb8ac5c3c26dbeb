"""Insight jobs against their SQL statements, on generated and odd tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from bazaarlens.operators import insights as ops
from bazaarlens.plans import cleaning
from bazaarlens.plans import insights as plans
from tests.conftest import assert_same_rows

CASES = [
    (plans.score_by_discount_band, plans.SCORE_BY_DISCOUNT_BAND_SQL),
    (plans.score_by_price_bin, plans.SCORE_BY_PRICE_BIN_SQL),
    (plans.score_by_price_bin_right_closed, plans.SCORE_BY_PRICE_BIN_RIGHT_CLOSED_SQL),
    (plans.price_by_free_shipping, plans.PRICE_BY_FREE_SHIPPING_SQL),
    (plans.vendor_score_stats, plans.VENDOR_SCORE_STATS_SQL),
    (plans.city_score_stats, plans.CITY_SCORE_STATS_SQL),
    (plans.vendor_bayesian_rating, plans.VENDOR_BAYESIAN_RATING_SQL),
    (plans.score_by_rating_value, plans.SCORE_BY_RATING_VALUE_SQL),
    (plans.active_sales_summary, plans.ACTIVE_SALES_SUMMARY_SQL),
    (plans.score_by_sales_bin, plans.SCORE_BY_SALES_BIN_SQL),
    (plans.national_threshold_by_price_bin, plans.NATIONAL_THRESHOLD_BY_PRICE_BIN_SQL),
    (plans.city_threshold_by_price_bin, plans.CITY_THRESHOLD_BY_PRICE_BIN_SQL),
    (plans.national_by_city_threshold_bin, plans.NATIONAL_BY_CITY_THRESHOLD_BIN_SQL),
    (plans.delivery_crosstab, plans.DELIVERY_CROSSTAB_SQL),
    (plans.delivery_crosstab_wide, plans.DELIVERY_CROSSTAB_WIDE_SQL),
    (plans.national_threshold_by_price_interval, plans.NATIONAL_THRESHOLD_BY_PRICE_INTERVAL_SQL),
    (plans.city_threshold_by_price_interval, plans.CITY_THRESHOLD_BY_PRICE_INTERVAL_SQL),
    (plans.national_by_city_threshold_interval, plans.NATIONAL_BY_CITY_THRESHOLD_INTERVAL_SQL),
    (plans.media_impact, plans.MEDIA_IMPACT_SQL),
    (plans.flag_score_comparison, plans.FLAG_SCORE_COMPARISON_SQL),
    (plans.category_label_lookup, plans.CATEGORY_LABEL_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_discount_bands_cover_prepared_rows(spark, sf001):
    from bazaarlens.plans.common import load_prepared

    bands = plans.score_by_discount_band(spark, sf001).collect()
    assert sum(r.listings for r in bands) == load_prepared(spark, sf001).count()
    assert {r.discount_band for r in bands} <= set(range(11))


@pytest.mark.parametrize(
    "job,flag,measure,prefix",
    [
        (plans.score_by_free_shipping, "isFreeShipping", "_score", "score"),
        (plans.score_by_variation, "has_variation", "_score", "score"),
        (plans.score_by_delivery, "has_delivery", "_score", "score"),
        (plans.weight_by_free_shipping, "isFreeShipping", "weight", "weight"),
    ],
    ids=["free_shipping", "variation", "delivery", "weight"],
)
def test_flag_summaries_match_sorted_values(spark, sf0001, job, flag, measure, prefix):
    rows = cleaning.load_prepared(spark, sf0001).select(flag, measure).collect()
    found = {r[flag]: r for r in job(spark, sf0001).collect()}
    assert set(found) == {r[flag] for r in rows}
    for value, got in found.items():
        group = [r for r in rows if r[flag] == value]
        own = np.sort([r[measure] for r in group if r[measure] is not None])
        assert got.listings == len(group)
        assert got[f"avg_{prefix}"] == pytest.approx(own.mean())
        assert got[f"stddev_{prefix}"] == pytest.approx(own.std(ddof=1))
        # The approximate median is a value of the group close to the middle rank.
        median = got[f"median_{prefix}"]
        low, high = np.searchsorted(own, median, "left") + 1, np.searchsorted(own, median, "right")
        off = len(own) / 10_000 + 1
        assert low <= high and low <= len(own) / 2 + off and high >= len(own) / 2 - off


def test_price_by_weight_bin_matches_pandas(spark, sf0001):
    kept = cleaning.outlier_filter(spark, sf0001).kept.select("weight", "price")
    found = {r.bin: r for r in ops.price_by_weight_bin(kept).collect()}
    rows = pd.DataFrame(kept.collect(), columns=["weight", "price"]).astype(float)
    low, width = rows["weight"].min(), (rows["weight"].max() - rows["weight"].min()) / 20
    expected = rows.groupby(np.floor((rows["weight"] - low) / width))["price"].agg(["mean", "size"])
    assert set(found) == set(expected.index)
    for k, (mean, size) in expected.iterrows():
        assert found[k].listings == size
        assert found[k].avg_price == pytest.approx(mean)
        assert found[k].bin_center == pytest.approx(low + (k + 0.5) * width)


def test_media_impact_with_the_largest_ids(spark):
    top = 2**63 - 1
    rows = [("a", top, 4.0, None, "s", None), ("a", top - 1, 2.0, None, None, "v"), ("b", -(2**63), 1.0, "m", None, "v")]
    df = spark.createDataFrame(rows, "name string, _id long, _score double, photo_MEDIUM string, photo_SMALL string, video_ORIGINAL string")
    found = {(r.has_photo, r.has_video): (r.avg_score, r.names) for r in ops.media_impact(df).collect()}
    assert found == {(False, True): (3.0, 1), (True, True): (1.0, 1)}
