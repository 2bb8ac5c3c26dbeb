"""Feature vectors learned from training rows alone."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from bazaarlens.plans import features as plans
from bazaarlens.sources.listings import read_listings
from tests.conftest import newest_table

SCHEMA = "key long, price double, flag boolean, colour string, title string, rare string, stock int"


def test_test_rows_change_no_training_row(spark, sf0001, tmp_path):
    def train_rows(folder):
        rows = plans.model_feature_table(spark, folder).where("split = 'train'")
        return sorted((r._id, r.label, tuple(r.features)) for r in rows.collect())

    before = train_rows(sf0001)
    names = [r.feature for r in newest_table(spark, "model_encoder").orderBy("position").collect()]
    assert len(names) == len(before[0][2]) and "price" in names and "_score" not in names
    assert {r.nulls_left for r in newest_table(spark, "model_nulls_left").collect()} == {0}
    side = plans.ops.split_by_key("_id", (0.8, 0.2), ("train", "test"), 42)
    listings = read_listings(spark, sf0001)
    changed = listings.withColumn("price", F.when(side == "test", -1.0).otherwise(F.col("price")))
    changed.where((side == "train") | (F.col("_id") % 3 == 0)).repartition(7).write.parquet(os.path.join(tmp_path, "listings.parquet"))
    assert train_rows(str(tmp_path)) == before
