"""MinHash near-duplicates: an LSH forest finds candidates, full shingle sets confirm them.

Each distinct shingle set gets a signature of 128 MinHash values. An order sorts
the signatures by its own permutation of these values, and sets that share the
first values of an order lie in one region of it. Neighbours with the longest
common prefix are the first candidates of a region. Where they leave it in
several parts, all its sets are compared by signature.

A crowded region is not compared at that depth. Its sets go on to longer
prefixes, and to more orders, so that two sets that should be linked still meet:
at the given depths and numbers of orders, about one link in 100,000 at a
similarity of just 0.85 is missed, and far fewer above it.

Candidates only say which sets belong to one family. Each family's full sets are
then brought together, in blocks of bounded size, and compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from bazaarlens.llm.components import connected_components
from bazaarlens.llm.storage import saved

SHINGLE_WORDS = 3
MIN_SIMILARITY_PERCENT = 85
VALUES = 128
# Prefix length of a region and number of orders in each wave, from shallow to deep.
DEPTHS = ((4, (2, 4, 14)), (8, (64,)), (12, (160,)))
# Regions with more sets go on to the next depth.
REGION_ROWS = 1000
# Full sets compared in one task, in bytes of their hashes.
BLOCK_BYTES = 4 << 20

_ODD = np.random.default_rng(7).integers(0, 2**32, (VALUES, 1), np.uint32) | np.uint32(1)
_SHINGLES_AT_ONCE = 8192


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, none without words.

    Words are runs without ASCII white space, with A-Z lower-cased.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.array([], np.uint64)
    own = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(own))
    mixed = np.full(len(own) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ own[k : len(own) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values of a set, 16 bits each."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 2**32 - 1, np.uint32)
    for i in range(0, len(short), _SHINGLES_AT_ONCE):
        np.minimum(least, (short[i : i + _SHINGLES_AT_ONCE] * _ODD).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def fewest_equal_values(percent: int) -> int:
    """Equal signature values that fewer than one in a million pairs of this similarity fall short of."""
    share = percent / 100
    return int(VALUES * share - 5.65 * (VALUES * share * (1 - share)) ** 0.5)


def _sketches(size: int):
    @F.pandas_udf("n_shingles long, digest binary, signature binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                own = shingle_hashes(text, size)
                known = len(own) > 0
                rows.append((len(own), xxh3_128_digest(own.tobytes()) if known else None, signature(own).tobytes() if known else None))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])

    return of.asNondeterministic()


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames of whole groups with the groups' first rows; the input is sorted by ``keys``."""

    def starts(frame: pd.DataFrame) -> np.ndarray:
        own = frame[keys].to_numpy()
        return np.flatnonzero(np.r_[True, (own[1:] != own[:-1]).any(axis=1)])

    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = starts(batch)[-1]
        if last or held and (held[-1][keys].to_numpy()[-1] != batch[keys].to_numpy()[0]).any():
            frame = pd.concat([*held, batch.iloc[:last]], ignore_index=True)
            held = []
            if len(frame):
                yield frame, starts(frame)
        held.append(batch.iloc[last:])
    if held:
        frame = pd.concat(held, ignore_index=True)
        yield frame, starts(frame)


def _forest(size: int, near: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all of ``size`` items connected by ``near``, which marks the neighbours of one item."""
    links, left = [], np.arange(size)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            linked = near(at)[left]
            links += [(at, other) for other in left[linked].tolist()]
            queue += left[linked].tolist()
            left = left[~linked]
    return links


def _links(frame: pd.DataFrame, found: list[tuple[int, int]]) -> pd.DataFrame:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    ids = frame["set_id"].to_numpy(np.int64)
    return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def _orders(depth: int, wave: int, count: int) -> np.ndarray:
    draw = np.random.default_rng([depth, wave])
    return np.array([draw.permutation(VALUES) for _ in range(count)])


def _values(frame: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(frame["signature"]), np.uint16).reshape(-1, VALUES)


def _regions(orders: np.ndarray, depth: int):
    """Rows (order, region, set_id): a region's number is a hash of the first values in its order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = _values(batch).astype(np.uint64)
            for k, order in enumerate(orders[:, :depth]):
                region = np.zeros(len(batch), np.uint64)
                for column in order:
                    region = (region ^ values[:, column]) * np.uint64(0xD6E8FEB86659FD93)
                    region ^= region >> np.uint64(32)
                yield pd.DataFrame({"order": np.int32(k), "region": region.view(np.int64), "set_id": batch["set_id"]})

    return run


def _alike(orders: np.ndarray, depth: int, percent: int):
    """Links between the roots of a region's sets whose sizes and signatures allow the similarity."""
    fewest = fewest_equal_values(percent)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, firsts in _whole_groups(batches, ["order", "region"]):
            values, sizes = _values(frame), frame["n_shingles"].to_numpy(np.int64)
            order, roots, found = frame["order"].to_numpy(), frame["root"].to_numpy(np.int64), []
            for a, b in zip(firsts.tolist(), [*firsts[1:].tolist(), len(frame)]):
                own, own_sizes, own_roots = values[a:b], sizes[a:b], roots[a:b]

                def near(i: int | np.ndarray, others: np.ndarray | slice = slice(None)) -> np.ndarray:
                    small, large = np.minimum(own_sizes[others], own_sizes[i]), np.maximum(own_sizes[others], own_sizes[i])
                    alike = ((own[others] == own[i]).sum(axis=-1) >= fewest) & (100 * small >= percent * large)
                    return alike | (own_roots[others] == own_roots[i])

                # In the region's order, the longest common prefixes are those of neighbours.
                ranked = np.lexsort(own[:, orders[order[a]][depth : depth + 8][::-1]].T)
                joined = near(ranked[:-1], ranked[1:]).all()
                pairs = np.c_[ranked[:-1], ranked[1:]] if joined else np.array(_forest(b - a, near), int).reshape(-1, 2)
                links = np.sort(own_roots[pairs], axis=1)
                found.append(np.unique(links[links[:, 0] < links[:, 1]], axis=0))
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return run


def candidate_families(sets: DataFrame, percent: int = MIN_SIMILARITY_PERCENT, region_rows: int = REGION_ROWS) -> DataFrame:
    """``(set_id, family)`` of every set: sets of ``percent`` similarity or more share a family, and some others do.

    ``sets`` has set_id, n_shingles and signature. Orders are taken in waves. Sets
    that a wave has joined count as one in the next, which only looks at
    regions that still hold several. Sets that crowd a region even at the last
    depth join its family without comparison.
    """
    families = sets.select("set_id", F.col("set_id").alias("family"))
    left = sets
    for level, (depth, waves) in enumerate(DEPTHS):
        last, crowds = level == len(DEPTHS) - 1, []
        for wave, count in enumerate(waves):
            orders = _orders(depth, wave, count)
            rows = left.select("set_id", "signature").mapInPandas(_regions(orders, depth), "order int, region long, set_id long")
            joined = families.where("set_id != family").withColumnRenamed("family", "root")
            rows = saved(rows.join(joined, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")), "regions")
            shared = rows.groupBy("order", "region").agg(F.count(F.lit(1)).alias("rows"), F.min("root").alias("low"), F.max("root").alias("high"))
            placed = rows.join(saved(shared.where("low < high"), "shared-regions"), ["order", "region"])
            links = (
                placed.where(F.col("rows") <= region_rows)
                .select("order", "region", "set_id", "root")
                .join(sets.select("set_id", "n_shingles", "signature"), "set_id")
                .repartition("order", "region")
                .sortWithinPartitions("order", "region")
                .mapInPandas(_alike(orders, depth, percent), "a long, b long")
            )
            crowded = placed.where(F.col("rows") > region_rows)
            if last:
                links = links.unionByName(crowded.select(F.col("root").alias("a"), F.col("low").alias("b")))
            else:
                crowds.append(saved(crowded.select("set_id").distinct(), "crowded-sets"))
            roots = connected_components(links).withColumnRenamed("node", "family")
            families = families.join(roots, "family", "left").select("set_id", F.coalesce("root", "family").alias("family"))
            families = saved(families, "families")
        crowds = [c for c in crowds if not c.isEmpty()]
        if not crowds:
            break
        for ids in crowds[1:]:
            crowds[0] = crowds[0].unionByName(ids)
        left = saved(sets.join(crowds[0].distinct(), "set_id", "left_semi"), "crowded-sets")
    return families


def _confirm(percent: int):
    """Links that join all full sets of a block connected by the similarity."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, firsts in _whole_groups(batches, ["family", "block"]):
            found = []
            for a, b in zip(firsts.tolist(), [*firsts[1:].tolist(), len(frame)]):
                if b - a < 2:
                    continue
                own = [np.frombuffer(x, np.uint64) for x in frame["hashes"].iloc[a:b]]
                sizes = np.array([len(x) for x in own])
                starts = np.r_[0, np.cumsum(sizes)[:-1]]
                distinct, numbers = np.unique(np.concatenate(own), return_inverse=True)
                marked = np.zeros(len(distinct), np.int64)

                def near(i: int) -> np.ndarray:
                    mine = numbers[starts[i] : starts[i] + sizes[i]]
                    marked[mine] = 1
                    both = np.add.reduceat(marked[numbers], starts)
                    marked[mine] = 0
                    return 100 * both >= percent * (sizes + sizes[i] - both)

                found += [(a + i, a + j) for i, j in _forest(b - a, near)]
            yield _links(frame, found)

    return run


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    return (
        rows.select("family", "block", "set_id", "hashes")
        .repartition("family", "block")
        .sortWithinPartitions("family", "block")
        .mapInPandas(_confirm(percent), "a long, b long")
    )


def _every_two(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Deal each family into blocks so that every two of its sets share one."""
    totals = rows.groupBy("family").agg(F.ceil(F.sum(F.length("hashes")) * 2 / block_bytes).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    pair = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other)
    )
    return rows.drop("block").join(saved(totals, "family-sizes"), "family").withColumn("block", F.explode(pair))


def _rooted(rows: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(links).withColumnRenamed("node", "set_id")
    return rows.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))


def confirmed_links(members: DataFrame, percent: int = MIN_SIMILARITY_PERCENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Links that connect all sets of a family with ``percent`` similarity or more, by their full sets.

    ``members`` has family, set_id and hashes. A family over ``block_bytes`` is
    first compared within blocks. Then one set stands for each part found, and
    only families that are still in several parts have all blocks compared.
    """
    totals = saved(members.groupBy("family").agg(F.ceil(F.sum(F.length("hashes")) / block_bytes).cast("int").alias("blocks")), "families")
    rows = members.join(totals, "family").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    links = saved(_compare(rows, percent), "confirmed")
    if totals.where("blocks > 1").isEmpty():
        return links
    large = saved(rows.where("blocks > 1"), "large-families")
    heads = _rooted(large, links).where("set_id = root").drop("root")
    links = saved(links.unionByName(_compare(_every_two(saved(heads, "heads"), block_bytes), percent)), "confirmed")
    parts = _rooted(large.select("family", "set_id"), links).groupBy("family").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    apart = large.join(saved(parts.where("low < high").select("family"), "parted-families"), "family", "left_semi")
    return links.unionByName(_compare(_every_two(saved(apart, "parted-sets"), block_bytes), percent))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Documents are linked when their sets of distinct word shingles have a
    Jaccard similarity of ``percent`` or more. ``component_id`` is the smallest
    doc_id reachable over links, the row's own included; ``kept`` marks the rows
    that carry it. Texts without words have an empty set and are linked with
    nothing. A null id is never the smallest unless all are null, and such rows
    are kept only then. Repeated rows stay.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketched = texts.withColumn("sketch", _sketches(size)("text")).select("doc_id", "text_hash", "sketch.*")
    sketched = saved(sketched, "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first")
    sets = sketched.where("digest is not null").groupBy("digest").agg(first, F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    sets = saved(sets.withColumn("set_id", F.monotonically_increasing_id()), "distinct-sets")

    families = candidate_families(sets, percent)
    shared = families.where("set_id != family")
    ends = shared.unionByName(shared.select(F.col("family").alias("set_id"), "family")).distinct()
    wanted = saved(sets.join(ends, "set_id").select("family", "set_id", "digest", "first.doc_id", "first.text_hash"), "family-members")

    @F.pandas_udf("binary")
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in batches:
            yield pd.Series([shingle_hashes(t, size).tobytes() for t in some], dtype=object)

    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_hash"] == wanted["text_hash"])
    members = texts.join(wanted, same).select("family", "set_id", hashes.asNondeterministic()("text").alias("hashes"))
    members = saved(members.dropDuplicates(["set_id"]), "family-sets")

    roots = _rooted(sets.select("set_id", "digest", "first"), confirmed_links(members, percent))
    lowest = roots.groupBy("root").agg(F.min(F.struct("first.none", "first.doc_id")).alias("lowest"))
    named = saved(roots.join(lowest, "root").select("digest", F.col("lowest.doc_id").alias("component_id")), "named-sets")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        sketched.join(named, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
