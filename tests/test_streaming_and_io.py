"""Incremental ingest and CSV exchange."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from bazaarlens.operators.prepare import prepare_listings
from bazaarlens.plans import exchange
from bazaarlens.plans.profile import NULL_PROFILE_SQL, NUMERIC_HISTOGRAMS_SQL
from bazaarlens.session import temporary_tables, write_and_reload, write_table
from bazaarlens.sources.listings import read_listings
from bazaarlens.streaming import start_prepared_ingest
from tests.conftest import assert_same_rows


def test_ingest_matches_batch_preparation(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="ingest-")
    src = os.path.join(scratch, "in")
    listings = read_listings(spark, sf0001)
    # two arrivals: the rows split by _id parity
    listings.where(F.col("_id") % 2 == 0).write.parquet(os.path.join(src, "a"))
    listings.where(F.col("_id") % 2 == 1).write.parquet(os.path.join(src, "b"))
    q = start_prepared_ingest(
        spark, os.path.join(src, "*"), os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    )
    q.awaitTermination(120)
    got = spark.read.parquet(os.path.join(scratch, "out"))
    expected = prepare_listings(listings)
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_listing_csv_round_trip_matches(spark, odd):
    assert_same_rows(exchange.listing_csv_round_trip(spark, odd), odd, exchange.LISTING_CSV_ROUND_TRIP_SQL)


def test_temporary_tables_go_and_others_stay(spark):
    rows = spark.range(5)
    before = write_table(rows, "kept")
    with temporary_tables(spark):
        outer = write_table(rows, "outer")
        with temporary_tables(spark):
            inner = write_table(rows, "inner")
            assert write_and_reload(rows, "read").count() == 5
        assert os.path.isdir(outer) and not os.path.exists(inner)
    after = write_table(rows, "kept")
    assert not os.path.exists(outer)
    assert os.path.isdir(before) and os.path.isdir(after)


def test_data_study_sections_hold_their_tables(spark, odd):
    listings = read_listings(spark, odd)
    study = {r.section: r for r in exchange.listing_data_study(spark, odd).collect()}
    roles = spark.read.parquet(study["column_roles"].path)
    assert roles.count() == study["column_roles"].rows == len(listings.columns)
    assert_same_rows(spark.read.parquet(study["null_profile"].path), odd, NULL_PROFILE_SQL)
    assert_same_rows(spark.read.parquet(study["numeric_histograms"].path), odd, NUMERIC_HISTOGRAMS_SQL)
    assert {r.listings for r in study.values()} == {listings.count()}
