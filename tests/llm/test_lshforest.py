"""Near-duplicate classes against exact similarities of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlens.llm import lshforest


def _shingles(text, size=3):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    return {" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _classes(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def _similar(sets, percent=85):
    return [(i, j) for i, j in combinations(sets, 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]


def _edited(r, words, edits):
    words = list(words)
    for _ in range(edits):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return words


def _varied_texts(seed: int) -> dict[int, str]:
    """Made-up texts: families with few and with many edits, chains of edits, and texts around one shared passage."""
    r = random.Random(seed)
    draw = lambda n: [f"w{r.randrange(500)}" for _ in range(n)]
    texts = []
    for k in range(12):
        start = draw(r.choice([7, 20, 60, 300]))
        texts += [_edited(r, start, r.randrange(0, 1 + len(start) // 25)) for _ in range(12)]
        for _ in range(4):
            start = _edited(r, start, max(1, len(start) // 50))
            texts.append(start)
    passage = draw(80)
    texts += [draw(r.randrange(5, 60)) + passage + draw(5) for _ in range(60)]
    r.shuffle(texts)
    return {i: " ".join(t) for i, t in enumerate(texts)}


def test_classes_match_all_pairs(spark):
    texts = _varied_texts(1)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {i: _shingles(t) for i, t in texts.items()}
    expected = _classes(sets, _similar(sets))
    rows = lshforest.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in rows)
    assert 20 < len(set(expected.values())) < len(texts)


@pytest.mark.parametrize("region_rows", [1000, 5, 1])
def test_crowded_regions_lose_no_link(spark, region_rows):
    texts = _varied_texts(2)
    hashes = {i: lshforest.shingle_hashes(t) for i, t in texts.items()}
    rows = [(i, len(h), lshforest.signature(h).tobytes()) for i, h in hashes.items()]
    sets = spark.createDataFrame(rows, "set_id long, n_shingles long, signature binary")
    found = {r.set_id: r.family for r in lshforest.candidate_families(sets, region_rows=region_rows).collect()}
    assert found.keys() == texts.keys()
    assert all(found[i] == found[j] for i, j in _similar({i: set(h.tolist()) for i, h in hashes.items()}))


@pytest.mark.parametrize("block_bytes", [1 << 20, 20_000, 3000])
def test_families_of_many_blocks_are_compared_in_full(spark, block_bytes):
    texts = _varied_texts(3)
    hashes = {i: lshforest.shingle_hashes(t) for i, t in texts.items()}
    members = spark.createDataFrame([(i % 2, i, h.tobytes()) for i, h in hashes.items()], "family long, set_id long, hashes binary")
    links = [(r.a, r.b) for r in lshforest.confirmed_links(members, block_bytes=block_bytes).collect()]
    exact = [(i, j) for i, j in _similar({i: set(h.tolist()) for i, h in hashes.items()}) if i % 2 == j % 2]
    assert {tuple(sorted(x)) for x in links} <= set(exact)
    assert _classes(texts, links) == _classes(texts, exact)


def test_signatures_estimate_the_similarity():
    r = np.random.default_rng(1)
    for share in (0.5, 0.85):
        equal = []
        for _ in range(200):
            pool = r.integers(0, 2**63, 400).astype(np.uint64)
            common = int(400 * share)
            half = (400 - common) // 2
            a, b = np.sort(pool[: common + half]), np.sort(np.r_[pool[:common], pool[common + half :]])
            equal.append((lshforest.signature(a) == lshforest.signature(b)).mean())
        assert abs(np.mean(equal) - share) < 0.01
        assert np.std(equal) < 1.3 * (share * (1 - share) / lshforest.VALUES) ** 0.5


def test_odd_documents(odd_docs, odd_texts, no_docs):
    rows = lshforest.near_duplicates(odd_docs.withColumn("kept", F.lit("x")).withColumn("digest", F.lit("y"))).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in odd_texts)
    component = {r.doc_id: r.component_id for r in rows if r.doc_id not in (None, 7)}
    assert component[1] == component[2] == 1
    assert [component[i] for i in (3, 4, 5)] == [3, 4, 5]  # no words
    assert sum(r.n_shingles == 0 for r in rows) == 4
    assert lshforest.near_duplicates(no_docs).count() == 0
