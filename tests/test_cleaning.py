"""Cleaning jobs against SQL, and properties of the approximate ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import clean as ops
from bazaarlens.plans import cleaning as plans
from bazaarlens.plans.common import load_prepared
from bazaarlens.sources.listings import read_listings
from tests.conftest import assert_same_rows, duck

CASES = [
    (plans.drop_sparse_columns, plans.DROP_SPARSE_COLUMNS_SQL),
    (plans.listing_null_audit, plans.LISTING_NULL_AUDIT_SQL),
    (plans.constant_columns, plans.CONSTANT_COLUMNS_SQL),
    (plans.drop_high_cardinality, plans.DROP_HIGH_CARDINALITY_SQL),
    (plans.mode_imputation, plans.MODE_IMPUTATION_SQL),
    (plans.prepared_listings, plans.PREPARED_LISTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
    assert_same_rows(job(spark, odd), odd, sql)


def test_median_fill_rank_within_tolerance(spark, odd):
    stats = {r.column_name: r for r in plans.median_imputation(spark, odd).collect()}
    con = duck(odd)
    for c in plans.MEDIAN_FILL_COLUMNS:
        vals = np.sort(np.array([v for (v,) in con.execute(f"SELECT {c} FROM listings WHERE {c} IS NOT NULL").fetchall()], dtype=float))
        n = len(vals)
        fill = stats[c].fill_value
        assert fill in set(vals.tolist())
        lo, hi = np.searchsorted(vals, fill, "left"), np.searchsorted(vals, fill, "right")
        # some occurrence of the value must sit within 0.01 * n of the middle rank
        assert lo - 0.01 * n - 1 <= n / 2 <= hi + 0.01 * n + 1
        nulls = con.execute(f"SELECT count(*) FROM listings WHERE {c} IS NULL").fetchall()[0][0]
        assert stats[c].filled_rows == nulls


def test_outlier_filter_counts_follow_fences(spark, odd):
    out = {r.column_name: r for r in plans.weight_price_outlier_filter(spark, odd).collect()}
    prepared = load_prepared(spark, odd)
    cond = F.lit(True)
    for c in ("weight", "price"):
        cond = cond & F.col(c).between(out[c].lower_fence, out[c].upper_fence)
    assert prepared.where(cond).count() == out["weight"].rows_kept == out["price"].rows_kept
    assert out["weight"].rows_kept + out["weight"].rows_removed == prepared.count()


def test_edge_sparse_threshold_inclusive(spark):
    df = spark.createDataFrame([(1, 1), (None, 2), (3, None), (4, None), (5, 5)], "a int, b int")
    got = {r.column_name: r.kept for r in ops.sparse_column_decisions(df).collect()}
    assert got == {"a": True, "b": False}


def test_edge_constant_columns(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, None, 2)], "a int, b int, c int")
    got = {r.column_name: r.kept for r in ops.constant_column_decisions(df).collect()}
    assert got == {"a": False, "b": False, "c": True}


def test_edge_mode_and_median_fill(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3), (None, 4), (None, None)], "s string, x bigint")
    mode = ops.fit_mode_fill(df, ["s"])
    assert mode.values["s"] == "a"
    med = ops.fit_median_fill(df, ["x"])
    assert med.values["x"] == 2.0
    filled = med.transform(mode.transform(df)).collect()
    assert [r.s for r in filled][-1] == "a" and filled[-1].x == 2


def test_listing_levels_source_rows(spark, sf001):
    rows = plans.cleaned_listings(spark, sf001)
    assert rows.count() == read_listings(spark, sf001).dropna(subset=rows.columns).count()


def test_preprocess_fits_on_train_only(spark):
    train = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "a"), (None, None)], "x double, s string")
    test = spark.createDataFrame([(100.0, "z"), (None, None)], "x double, s string")
    out = ops.preprocess(train, test, ["x"], ["s"])
    rows = out.test.collect()
    assert rows[1].x == 2.0
    # unseen 'z' and the filled mode 'a' are encoded from training levels only
    assert (rows[0].s_0, rows[0].s_1) == (0.0, 0.0)
    assert (rows[1].s_0, rows[1].s_1) == (1.0, 0.0)


def test_threshold_right_closed_bins(spark):
    from bazaarlens.operators.insights import threshold_by_bin

    df = spark.createDataFrame([(0.0, 1.0), (5.0, None), (10.0, 3.0)], "price double, t double")
    rows = threshold_by_bin(df, "price", "t", n=2, bins="right_closed").orderBy("bin").collect()
    assert [(r.bin, r.listings) for r in rows] == [(0, 0), (1, 1)]
    assert rows[1].avg_threshold == 3.0
