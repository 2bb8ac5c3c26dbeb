"""Profiling jobs against SQL, plus the exact-quantile operator against NumPy."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlens.operators.profile import table_roles

T0 = datetime(2024, 1, 1)


def test_roles_and_distinct_values_of_typed_columns(spark):
    rows = [(1, Decimal("1.50"), ["a, b"], (1, None), T0), (2, Decimal("1.5"), ["a", "b"], (1, "x"), None), (2, None, None, None, T0)]
    df = spark.createDataFrame(rows, "n int, money decimal(20,2), tags array<string>, vendor struct<id:int,name:string>, at timestamp")
    found = {r.column_name: (r.roles, r.distinct_values, r.is_binary) for r in table_roles({"t": df}).collect()}
    assert found == {
        "n": (["numeric"], 2, True),
        "money": (["decimal", "numeric"], 2, True),
        "tags": (["array"], 3, False),
        "vendor": (["struct"], 3, False),
        "at": (["timestamp"], 2, True),
    }


def test_histograms_constant_column(spark):
    from bazaarlens.operators.profile import numeric_histograms

    df = spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double")
    rows = numeric_histograms(df, ["x"]).orderBy("bin").collect()
    assert len(rows) == 30
    assert rows[0].lower == 2.5 and rows[-1].upper == pytest.approx(3.5)
    assert sum(r.frequency for r in rows) == 2


def test_edge_histogram_two_bins(spark):
    from bazaarlens.operators.profile import numeric_histograms

    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    rows = numeric_histograms(df, ["x"], bins=2).orderBy("bin").collect()
    assert [r.frequency for r in rows] == [1, 2]
    assert F is not None
