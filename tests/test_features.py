"""Feature jobs against SQL, and properties of the random and learned ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import features as fops
from bazaarlens.plans import features as plans
from bazaarlens.sources.listings import read_listings
from tests.conftest import assert_same_rows, newest_table

CASES = [
    (plans.score_classes, plans.SCORE_CLASSES_SQL),
    (plans.listing_levels, plans.LISTING_LEVELS_SQL),
    (plans.listing_transactions, plans.LISTING_TRANSACTIONS_SQL),
    (plans.string_index_levels, plans.STRING_INDEX_LEVELS_SQL),
    (plans.status_one_hot, plans.STATUS_ONE_HOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
    assert_same_rows(job(spark, odd), odd, sql)


def test_seeded_split_share_and_cover(spark, odd):
    out = plans.seeded_split(spark, odd)
    n = read_listings(spark, odd).count()
    assert out.count() == n
    train = out.where("split = 'train'").count()
    assert abs(train / n - 0.8) <= 4 * math.sqrt(0.16 / n)
    again = plans.seeded_split(spark, odd)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_split_is_the_same_for_any_partitioning(spark):
    # 300 different rows, some with NULLs, and one row that fills three blocks of copies.
    rows = spark.range(300).selectExpr("id", "nullif(id % 7, 0) AS value")
    rows = rows.unionByName(spark.range(25_000).selectExpr("-1L AS id", "CAST(NULL AS BIGINT) AS value"))
    splits = [
        sorted(fops.with_split(rows.repartition(n), (0.6, 0.2, 0.2), ("a", "b", "c"), 5).groupBy("id", "value", "split").count().collect(), key=str)
        for n in (2, 7)
    ]
    assert splits[0] == splits[1]
    assert sum(r["count"] for r in splits[0]) == 25_300
    copies = {r.split: r["count"] for r in splits[0] if r.id == -1}
    for name, share in {"a": 0.6, "b": 0.2, "c": 0.2}.items():
        assert abs(copies[name] / 25_000 - share) <= 4 * math.sqrt(share * (1 - share) / 25_000)


def test_rows_that_occur_once_stay_where_they_are(spark):
    out = fops.with_split(spark.range(0, 1000, 1, 4), (0.8, 0.2), ("train", "test"), 42)
    assert [r.id for r in out.collect()] == list(range(1000))


def test_split_sizes_are_written(spark, odd):
    out = plans.seeded_split(spark, odd)
    sizes = newest_table(spark, "seeded_split_sizes")
    assert sorted(sizes.collect()) == sorted(out.groupBy("split").count().collect())


def test_labelled_points_keep_values(spark, odd):
    pts = plans.labelled_points(spark, odd)
    listings = read_listings(spark, odd).where(F.col("_score").isNotNull())
    assert pts.count() == listings.count()
    assert pts.where(F.exists("features", lambda x: x.isNull())).count() == 0
    assert pts.where(F.size("features") != 3).count() == 0


def test_train_test_imputation(spark, odd):
    rows = {r.column_name: r for r in plans.train_test_imputation(spark, odd).collect()}
    for r in rows.values():
        if r.fill_value is not None:
            assert r.test_nulls_after == 0


def test_edge_levels_and_classes(spark):
    df = spark.createDataFrame([(1, 3.0, 149.9), (2, 3.0, 150.0), (3, 3.0, 300.0), (4, None, None)], "_id long, price double, _score double")
    out = {r._id: r for r in fops.add_levels(df, ["price"]).collect()}
    assert out[1].price_category == "Very High" and out[4].price_category is None
    assert [out[i].score_category for i in (1, 2, 3, 4)] == ["Low", "Medium", "High", None]


def test_edge_one_hot_unseen_and_null(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, "c"), (5, None)], "_id long, s string")
    rows = {r._id: r for r in fops.one_hot(df, "s").collect()}
    assert (rows[3].s_0, rows[1].s_1, rows[2].s_2) == (1.0, 1.0, 0.0) or rows[2].s_1 == 1.0
    assert rows[5].s_0 == rows[5].s_1 == rows[5].s_2 == 0.0


def test_value_arrays_follow_cleaned_columns(spark, odd):
    from bazaarlens.plans.cleaning import cleaned_listings

    cleaned = cleaned_listings(spark, odd)
    arrays = plans.listing_value_arrays(spark, odd)
    assert arrays.count() == cleaned.count()
    assert arrays.where(F.size("values") != len(cleaned.columns)).count() == 0
    text_cols = [f.name for f in cleaned.schema.fields if f.dataType.simpleString() == "string"]
    bool_cols = [f.name for f in cleaned.schema.fields if f.dataType.simpleString() == "boolean"]
    row = cleaned.first()
    first = arrays.first()["values"]
    for c in text_cols:
        assert first[cleaned.columns.index(c)] == row[c]
    for c in bool_cols:
        assert first[cleaned.columns.index(c)] in ("true", "false")


def test_a_mostly_null_measure_has_no_levels_and_no_items(spark, sf0001, tmp_path):
    listings = read_listings(spark, sf0001).withColumn("stock", F.when(F.col("_id") % 2 == 0, F.col("stock")))
    listings.write.parquet(str(tmp_path / "listings.parquet"))
    levels = plans.listing_levels(spark, str(tmp_path))
    assert levels.count() > 0 and levels.where("stock_category IS NOT NULL OR price_category IS NULL").count() == 0
    items = plans.listing_transactions(spark, str(tmp_path)).select(F.explode("items").alias("item"))
    assert items.where("item LIKE 'stock%'").count() == 0
