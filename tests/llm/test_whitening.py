"""Whitened vectors against NumPy's eigenvectors of the full covariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlens.llm import whitening


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, v array<double>")


def _expected(x, k):
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1][:k], directions[:, ::-1][:, :k]
    return values, (x - fit.mean(axis=0)) @ directions / np.sqrt(values)


@pytest.mark.parametrize("d,k,spread", [(64, 4, 0.02), (50, 3, 3.0), (5, 4, 1.0)])
def test_components_match_a_full_decomposition(spark, d, k, spread):
    r = np.random.default_rng(d)
    x = np.round(r.standard_normal((600, d)) * np.linspace(1 + spread, 1, d) * 100) + 1000
    x = np.r_[x, np.repeat(x[:1], 300, axis=0)]  # a vector that fills a third of the rows counts once
    df = _frame(spark, x.tolist()).repartition(5)
    model = whitening.fit_whitening(df, "v", k)
    values, expected = _expected(x, k)
    assert model.n == 600 and np.allclose(model.eigenvalues, values, rtol=1e-12)
    assert model.identity_error < 1e-9
    rows = df.select("vec_id", whitening.whitened(model, F.col("v")).alias("w")).orderBy("vec_id").collect()
    found = np.array([row.w for row in rows])
    signs = np.sign((found * expected).sum(axis=0))
    assert np.abs(found * signs - expected).max() < 1e-8


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [1.0, None], [nan, 1.0], [1.0, -inf], [1.0, 2.0], [1.0, 2.0], [3.0, 2.0], [5.0, 2.0], [1.0, 2.0, 3.0]]
    df = _frame(spark, vectors)
    finite = df.where(whitening.is_finite(F.col("v")))
    assert [r.vec_id for r in finite.orderBy("vec_id").collect()] == [1, 5, 6, 7, 8, 9]
    model = whitening.fit_whitening(finite, "v", 2)
    assert model.n == 3 and len(model.eigenvalues) == 1  # the second dimension never changes
    found = {r.vec_id: r.w for r in finite.select("vec_id", whitening.whitened(model, F.col("v")).alias("w")).collect()}
    assert found[1] is None and found[9] is None and found[5] == found[6]
    assert abs(abs(found[5][0]) - 1.5**0.5) < 1e-12 and abs(found[7][0]) < 1e-12


def test_no_vectors_and_no_variance(spark):
    assert whitening.fit_whitening(_frame(spark, []), "v") is None
    model = whitening.fit_whitening(_frame(spark, [[2.0, 1.0]] * 3), "v")
    assert model.n == 1 and len(model.eigenvalues) == 0
