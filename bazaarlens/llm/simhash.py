"""SimHash near-duplicates: 64-bit fingerprints linked at a few differing bits.

Links are found by the generalised pigeonhole principle. The 64 bits are dealt
into parts and part i gets a threshold t_i such that the sum of (t_i + 1) is the
allowed distance + 1. Two fingerprints within that distance then differ in at
most t_i bits of some part i (a part with t_i = -1 is not probed). Correlated
bits share a part, and the thresholds are chosen by dynamic programming on
candidate counts estimated from a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bazaarlens.llm.components import connected_components
from bazaarlens.llm.storage import saved

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Fingerprints from which bit correlations and candidate counts are estimated.
SAMPLE_ROWS = 2000
# Larger buckets are split into blocks that are compared pair by pair in separate tasks.
BUCKET_ROWS = 20_000
# Costs of a plan in about a microsecond: a probe row written and shuffled, a pair compared.
_ROW_COST, _PAIR_COST = 1.0, 0.005

_BYTES = np.arange(8, dtype=np.uint16) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_SHINGLES_AT_ONCE = 500_000


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half of the XXH64 values (seed 42) of the word shingles.

    Words are runs without ASCII white space, with A-Z lower-cased. Fewer words
    than ``size`` form one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= size:
        return xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-size] + 1).tolist()]
    counts, n = np.zeros(2048, np.int64), len(starts)
    ends = ends[size - 1 :].tolist()
    for i in range(0, n, _SHINGLES_AT_ONCE):
        spans = zip(starts[i : i + _SHINGLES_AT_ONCE], ends[i : i + _SHINGLES_AT_ONCE])
        h = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        counts += np.bincount((h.view(np.uint8).reshape(-1, 8) + _BYTES).ravel(), minlength=2048)
    ones = counts.reshape(8, 256) @ _BITS
    return int(np.packbits(ones.ravel() * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, size: int = SHINGLE_WORDS, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of the whole text as a signed long."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, size) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(into, of.asNondeterministic()(F.col(text)))


@dataclass(frozen=True)
class Part:
    """Bits that are probed together, and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)


def _group_bits(bits: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deal 64 bits into parts of like size, each grown by the bit most correlated with it."""
    centred = bits - bits.mean(axis=0)
    scale = np.sqrt((centred**2).sum(axis=0))
    alike = np.abs(centred.T @ centred) / np.maximum(np.outer(scale, scale), 1e-9)
    left, found = list(range(64)), []
    for k in range(parts):
        own = [left.pop(0)]
        while len(own) < (64 * (k + 1)) // parts - (64 * k) // parts:
            own.append(left.pop(int(np.argmax(alike[np.ix_(left, own)].sum(axis=1)))))
        found.append(tuple(sorted(own)))
    return found


def _share_within(bits: np.ndarray, most: int) -> np.ndarray:
    """Estimated share of pairs that differ in at most 0..``most`` of these bits.

    The larger of the sample's share and that of independent bits, since a
    sample cannot show shares below one in its number of pairs.
    """
    packed = np.packbits(bits, axis=1)
    seen = np.zeros(most + 1)
    for k in range(1, len(packed)):
        apart = np.bitwise_count(packed[k:] ^ packed[:-k]).sum(axis=1)
        seen += np.bincount(apart[apart <= most], minlength=most + 1)
    ones = bits.mean(axis=0)
    free = np.eye(1, most + 1)[0]
    for p in 2 * ones * (1 - ones):
        free = free * (1 - p) + np.concatenate([[0], free[:-1]]) * p
    return np.maximum(np.cumsum(seen) / max(1, len(bits) * (len(bits) - 1) // 2), np.cumsum(free))


def plan_parts(sample: np.ndarray, rows: int, distance: int) -> list[Part]:
    """The cheapest parts and thresholds for ``rows`` distinct fingerprints."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    best: tuple[float, list[Part]] = (float("inf"), [])
    for parts in range(1, distance + 2):
        groups = _group_bits(bits.astype(np.float64), parts)
        # state: sum of (threshold + 1) so far -> (cost, parts)
        states: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for own in groups:
            near = _share_within(bits[:, own], distance)
            grown: dict[int, tuple[float, list[Part]]] = {}
            for used, (cost, chosen) in states.items():
                for t in range(-1, distance - used + 1):
                    probes = sum(comb(len(own), j) for j in range(t + 1)) * rows
                    pairs = rows * rows / 2 * near[t] if t >= 0 else 0
                    total = cost + _ROW_COST * probes + _PAIR_COST * pairs
                    if total < grown.get(used + t + 1, (float("inf"),))[0]:
                        grown[used + t + 1] = (total, [*chosen, *([Part(own, t)] if t >= 0 else [])])
            states = grown
        best = min(best, states[distance + 1], key=lambda x: x[0])
    return best[1]


def _probe(parts: list[Part]):
    """Rows (part, bucket, fingerprint): the part's bits with up to ``threshold`` ones cleared.

    Two values that differ in at most t bits meet where each has cleared the
    ones that the other lacks.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for k, part in enumerate(parts):
                for size in range(part.threshold + 1):
                    for chosen in combinations(part.bits, size):
                        cleared = np.uint64(sum(1 << b for b in chosen))
                        some = own[(own & cleared) == cleared]
                        bucket = some & np.uint64(part.mask) & ~cleared
                        yield pd.DataFrame({"part": np.int32(k), "bucket": bucket.view(np.int64), "fingerprint": some.view(np.int64)})

    return run


def _forest(x: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all values of ``x`` connected by steps of at most ``distance`` bits."""
    links, left = [], np.arange(len(x))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(x[left] ^ x[at]) <= distance
            if near.any():
                links += [(at, other) for other in left[near].tolist()]
                queue += left[near].tolist()
                left = left[~near]
    return links


def _verify(distance: int):
    """Compare the fingerprints of each bucket in full; rows arrive sorted by bucket."""

    def links(batch: pd.DataFrame) -> pd.DataFrame:
        x = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
        keys = batch[["part", "bucket", "block"]].to_numpy()
        firsts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(x) else np.array([], int)
        sizes = np.diff(np.r_[firsts, len(x)])
        a, b = [], []
        pairs = firsts[sizes == 2]
        near = pairs[np.bitwise_count(x[pairs] ^ x[pairs + 1]) <= distance]
        a.append(x[near])
        b.append(x[near + 1])
        for at, size in zip(firsts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            own = x[at : at + size]
            if found := _forest(own, distance):
                i, j = np.array(found).T
                a.append(own[i])
                b.append(own[j])
        return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # pieces of a bucket that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            keys = batch[["part", "bucket", "block"]].to_numpy()
            own = (keys == keys[-1]).all(axis=1)
            whole = int(np.argmax(own))  # rows before the last bucket
            if whole or held and (held[-1][["part", "bucket", "block"]].to_numpy()[-1] != keys[0]).any():
                yield links(pd.concat([*held, batch.iloc[:whole]], ignore_index=True))
                held = []
            held.append(batch.iloc[whole:])
        if held:
            yield links(pd.concat(held, ignore_index=True))

    return run


def _split_large(probes: DataFrame, most: int) -> DataFrame:
    """Deal buckets of over ``most`` rows into blocks so that every two rows share one."""
    keys = ["part", "bucket"]
    large = probes.groupBy(*keys).count().where(F.col("count") > most)
    blocks = F.ceil(F.col("count") / (most / 2)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pair = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other) + 1,
    )
    return (
        probes.join(large.select(*keys, blocks.alias("blocks")), keys, "left")
        .withColumn("block", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pair)))
        .select(*keys, "block", "fingerprint")
    )


def link_fingerprints(values: DataFrame, distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Not every pair is listed: within a bucket the links form a spanning forest.
    """
    sample = values.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_ROWS).toPandas()["fingerprint"].to_numpy(np.int64)
    if len(sample) < 2:
        return values.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    parts = plan_parts(sample.view(np.uint64), values.count(), distance)
    probes = saved(values.select("fingerprint").mapInPandas(_probe(parts), "part int, bucket long, fingerprint long"), "probes")
    keys = ["part", "bucket", "block"]
    return (
        _split_large(probes, bucket_rows)
        .repartition(*keys)
        .sortWithinPartitions(*keys, "fingerprint")
        .mapInPandas(_verify(distance), "a long, b long")
    )


def _components(printed: DataFrame, distance: int) -> DataFrame:
    """``(fingerprint, component_id, representative)`` of a table with doc_id and fingerprint."""
    values = saved(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("low_id")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(values, distance))
    rooted = values.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    # Nulls last: a null id never stands for a component that has a numbered document.
    first = F.min(F.struct(F.col("low_id").isNull().alias("none"), "low_id", "fingerprint")).alias("first")
    return rooted.join(rooted.groupBy("root").agg(first), "root").select(
        "fingerprint",
        F.col("first.low_id").alias("component_id"),
        (F.col("first.fingerprint") == F.col("fingerprint")).alias("representative"),
    )


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over linked fingerprints,
    the document's own included (null if all of them are null). Texts without
    words share fingerprint 0 and link like others. Repeated rows stay.
    """
    printed = saved(with_fingerprint(docs.select("doc_id", "text"), size).select("doc_id", "fingerprint"), "fingerprints")
    return printed.join(_components(printed, distance).drop("representative"), "fingerprint")


def one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each near-duplicate component: the one with the smallest doc_id, all columns kept."""
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("document"))
    printed = saved(with_fingerprint(rows, size, text="document.text"), "fingerprinted")
    first = _components(printed.select("doc_id", "fingerprint"), distance).where("representative").alias("first")
    # The id is part of the join key, so the copies of one text spread over all tasks.
    same = (F.col("own.fingerprint") == F.col("first.fingerprint")) & F.col("own.doc_id").eqNullSafe(F.col("first.component_id"))
    kept = printed.alias("own").join(first, same, "left_semi")
    return kept.dropDuplicates(["fingerprint"]).select("document.*")
