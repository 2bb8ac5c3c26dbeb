"""Neighbour jobs against SQL and a brute-force NumPy search."""

from __future__ import annotations

import numpy as np
import pytest
from bazaarlens.operators.features import split_by_key
from bazaarlens.sources.listings import read_listings


def _exact(corpus, queries, k):
    """(similarity, ids) of the k best corpus rows per query, by similarity and then id."""
    unit = lambda m: m / np.where((n := np.sqrt((m * m).sum(axis=1, keepdims=True))) == 0, 1, n)
    sims = unit(queries) @ unit(corpus).T
    order = np.argsort(-sims, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(sims, order, axis=1), order


def _listing_like(seed, n):
    """Vectors made up for the test: many on the price axis, many repeats, a few zero and some spread out."""
    rng = np.random.default_rng(seed)
    m = np.c_[rng.poisson(0.5, n), rng.integers(0, 40, n) * 10_000.0, rng.integers(0, 11, n) / 2.0 * (rng.random(n) < 0.6)]
    m[: n // 20] = rng.normal(size=(n // 20, 3))
    return m


def test_split_depends_on_the_key_alone(spark, sf0001):
    listings = read_listings(spark, sf0001)
    side = split_by_key("_id", (0.6, 0.2, 0.2), ("a", "b", "c"), 321).alias("side")
    once = {r._id: r.side for r in listings.repartition(2).select("_id", side).collect()}
    again = {r._id: r.side for r in listings.where("stock > 3").repartition(7).select("_id", side).collect()}
    assert all(once[i] == s for i, s in again.items())
    assert abs(sum(s == "a" for s in once.values()) / len(once) - 0.6) < 0.05
