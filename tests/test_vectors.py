"""Neighbours of stored vectors against SQL and a plain search over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import TaskContext

from bazaarlens.operators import vectors


def _plain(rows, k=3):
    """(neighbours, prediction) per row position."""
    out = []
    for i, (_, _, v) in enumerate(rows):
        near = []
        for j, (other, label, w) in enumerate(rows):
            if i != j and len(v) == len(w):
                size = np.linalg.norm(v) * np.linalg.norm(w)
                near.append((-round(float(np.dot(v, w) / size) if size else 0.0, 9), other, label))
        near = sorted(near)[:k]
        votes = {}
        for place, (s, _, label) in enumerate(near):
            votes.setdefault(label, [[], -place])[0].append(-s)
        best = max(votes, key=lambda x: (np.mean(votes[x][0]), votes[x][1])) if votes else None
        out.append(([n for _, n, _ in near], best))
    return out


@pytest.mark.parametrize("block_values", [1 << 19, 200, 7])
def test_mixed_lengths_zero_vectors_and_ties(spark, monkeypatch, block_values):
    r = np.random.default_rng(5)
    rows = [(i, int(r.integers(0, 3)), r.integers(-2, 3, int(r.choice([2, 3, 7]))).astype(float).tolist()) for i in range(160)]
    rows += [(200, 1, [1.0] * 9), (201, 2, [0.0] * 7), (202, 2, [3e200, 3e200]), (203, 0, [1e-200, 1e-200])]
    odd = [(300, None, [1.0, 2.0]), (301, 1, None), (302, 1, []), (303, 1, [float("nan"), 1.0]), (304, 1, [None, 1.0]), (305, 1, [float("inf"), 1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    every = vectors.nearest_vectors
    monkeypatch.setattr(vectors, "nearest_vectors", lambda rows, k: every(rows, k, block_values))
    got = {r.vec_id: (r.neighbors, r.prediction) for r in vectors.classify_vectors(df.repartition(3)).collect()}
    # the plain search squares the entries, so the two extreme vectors are scaled for it
    scaled = [(i, y, [1.0, 1.0]) if i in (202, 203) else (i, y, v) for i, y, v in rows]
    assert got == {i: found for (i, _, _), found in zip(rows, _plain(scaled))}
    assert got[200] == ([], None)


def test_pairs_of_blocks_are_spread_over_as_many_tasks(spark, monkeypatch):
    compare = vectors._best_of_pair

    def marked(k):
        run = compare(k)
        return lambda pair: run(pair).assign(label=TaskContext.get().partitionId())

    monkeypatch.setattr(vectors, "_best_of_pair", marked)
    rows = spark.createDataFrame([(i, i, 0, [float(i), 1.0]) for i in range(60)], "row long, id long, label int, vector array<double>")
    found = vectors.nearest_vectors(rows, 59, block_values=12).toPandas()
    assert len(found) == 60 * 59 and found.label.nunique() > 20  # 55 pairs
