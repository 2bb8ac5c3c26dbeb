"""Fingerprints and components against plain definitions over all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlens.llm import simhash
from bazaarlens.llm.components import connected_components


def _roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def _near(values, distance):
    return [(a, b) for i, a in enumerate(values) for b in values[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= distance]


def test_fingerprint_is_the_majority_of_spark_hashes(spark, odd_texts):
    white = str.maketrans("\t\n\v\f\r", " " * 5)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text in [t for _, t in odd_texts if t and len(t) < 5000][:8]:
        words = [w for w in text.translate(white).translate(lower).split(" ") if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashed = spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s").alias("h")).collect()
        expected = sum(1 << b for b in range(64) if 2 * sum(r.h >> b & 1 for r in hashed) > len(hashed))
        assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def _clustered(seed: int) -> list[int]:
    """Distinct values in chains a few bits apart, a dense ball, and unrelated ones."""
    r = random.Random(seed)
    flip = lambda v, n: v ^ sum(1 << b for b in r.sample(range(64), n))
    values = [r.getrandbits(64) for _ in range(150)]
    for start in values[:20]:
        for _ in range(6):
            start = flip(start, r.randint(1, 5))
            values.append(start)
    values += [flip(values[30], r.randint(1, 3)) for _ in range(150)]
    return [int(np.uint64(v).view(np.int64)) for v in dict.fromkeys(values)]


@pytest.mark.parametrize("distance,bucket_rows", [(3, 20_000), (3, 8), (1, 20_000), (5, 20_000)])
def test_links_connect_what_all_pairs_connect(spark, distance, bucket_rows):
    values = _clustered(distance)
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance, bucket_rows)
    found = [(r.a, r.b) for r in links.collect()]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= distance for a, b in found)
    assert _roots(values, found) == _roots(values, _near(values, distance))


@pytest.mark.parametrize("thresholds", [[(0, 16, 0), (16, 32, 0), (32, 48, 0), (48, 64, 0)], [(0, 32, 1), (32, 64, 1)], [(0, 40, 2), (40, 64, 0)]])
def test_every_valid_plan_finds_all_links(spark, monkeypatch, thresholds):
    parts = [simhash.Part(tuple(range(a, b)), t) for a, b, t in thresholds]
    monkeypatch.setattr(simhash, "plan_parts", lambda *_: parts)
    values = _clustered(7)
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3)
    assert _roots(values, [(r.a, r.b) for r in links.collect()]) == _roots(values, _near(values, 3))


def test_plan_thresholds_satisfy_the_pigeonhole():
    sample = np.array([random.Random(i).getrandbits(64) for i in range(300)], np.uint64)
    for rows in (1_000, 10**7, 10**10):
        assert sum(p.threshold + 1 for p in simhash.plan_parts(sample, rows, 3)) == 4


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 160)] + [(200, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {k: v for k, v in found.items() if k <= 60 and k} == dict.fromkeys(range(1, 61), 0)
    assert all(found[k] == 100 for k in range(101, 160)) and 200 not in found


def test_near_duplicates_of_odd_documents(odd_docs, odd_texts):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in odd_texts)
    component = {r.doc_id: r.component_id for r in rows if r.doc_id not in (None, 7)}
    assert component[1] == component[2] == 1
    assert component[3] == component[4] == component[5] == 3  # no words


def test_one_of_each_keeps_columns_and_one_row_a_group(odd_docs):
    kept = simhash.one_of_each(odd_docs)
    assert kept.schema == odd_docs.schema
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[1] == 1 and ids[2] == 0 and ids[3] == 1 and ids[4] == ids[5] == 0 and ids[6] == 1 and ids[7] == 2


def test_no_documents(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.one_of_each(no_docs).count() == 0
