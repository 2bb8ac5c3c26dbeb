"""Constant pairs, boolean features, isotonic means and line breaks, on small invented rows."""

from __future__ import annotations

import random

import numpy as np

from bazaarlens.operators import clean


def test_preprocess_makes_booleans_numbers(spark):
    train = spark.createDataFrame([(1.0, True, "x"), (None, True, "y"), (3.0, None, "x")], "n double, f boolean, t string")
    test = spark.createDataFrame([(None, None, "z"), (5.0, False, None)], "n double, f boolean, t string")
    done = clean.preprocess(train, test, ["n"], ["f", "t"])
    assert [r.f for r in done.train.collect()] == [1, 1, 1]
    assert sorted(r.f for r in done.test.collect()) == [0, 1]


def _monotone_fit(y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Least-squares non-decreasing fit by the max-min formula."""
    mean = lambda a, b: np.average(y[a : b + 1], weights=w[a : b + 1])
    n = len(y)
    return np.array([max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)])
