"""Cosine nearest neighbours within one table of vectors of any length.

Long vectors leave no region of space that could be skipped, so all pairs of one
length are compared, exactly and in bounded pieces: rows are dealt into blocks
by a hash, and each pair of blocks is one matrix product in one task. Only the k
best per row and pair of blocks leave a task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.operators.knn import best_columns, knn_vote
from bazaarlens.session import write_and_reload

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Numbers in one block of vectors (4 MB).
BLOCK_VALUES = 1 << 19
# Rows of a block compared at once, which bounds the similarity matrix.
ROWS_AT_ONCE = 512
SIMILARITY_DECIMALS = 9


def is_usable(vector: Column) -> Column:
    """True for a vector with entries, all of them present and finite."""
    bound = F.lit(float("inf"))
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < bound))
    return F.coalesce((F.size(vector) > 0) & sound, F.lit(False))


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors scaled to length 1, zero vectors as they are."""
    m = np.stack(vectors.to_numpy()).astype(np.float64)
    for size in (lambda x: np.abs(x).max(axis=1, keepdims=True), lambda x: np.sqrt((x * x).sum(axis=1, keepdims=True))):
        length = size(m)
        m = m / np.where(length == 0, 1, length)
    return m


def _best_of_pair(k: int):
    """The k best neighbours that the rows of two blocks find in the other one, or in the one block itself."""

    def best(asked: pd.DataFrame, others: pd.DataFrame, same: bool) -> Iterator[pd.DataFrame]:
        a, b = _units(asked["vector"]), _units(others["vector"])
        for at in range(0, len(a), ROWS_AT_ONCE):
            sims = np.round(a[at : at + ROWS_AT_ONCE] @ b.T, SIMILARITY_DECIMALS)
            rows = np.arange(len(sims))
            if same:
                sims[rows, at + rows] = -np.inf
            top = best_columns(sims, k)
            found = np.take_along_axis(sims, top, axis=1).ravel()
            yield pd.DataFrame(
                {
                    "row": np.repeat(asked["row"].to_numpy()[at : at + ROWS_AT_ONCE], top.shape[1]),
                    "neighbor": others["id"].to_numpy()[top].ravel(),
                    "label": others["label"].to_numpy()[top].ravel(),
                    "similarity": found,
                }
            )[np.isfinite(found)]

    def run(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values(["id", "row"])
        first, second = (pair[pair["block"] == b] for b in (pair["block"].min(), pair["block"].max()))
        if pair["low"].iloc[0] == pair["high"].iloc[0]:
            return pd.concat(best(pair, pair, True))
        if len(first) == len(pair):  # the other block is empty
            return pair.iloc[:0].rename(columns={"id": "neighbor"}).assign(similarity=0.0)[["row", "neighbor", "label", "similarity"]]
        return pd.concat([*best(first, second, False), *best(second, first, False)])

    return run


def nearest_vectors(rows: DataFrame, k: int, block_values: int = BLOCK_VALUES) -> DataFrame:
    """(row, rank, neighbor, label, similarity): the k most similar other rows with a vector of the same length.

    ``rows`` has row (unique), id, label and vector. Similarities are rounded to
    ``SIMILARITY_DECIMALS``, 0 for zero vectors, and ties go to the smaller id.
    """
    sized = rows.withColumn("length", F.size("vector"))
    blocks = F.ceil(F.count(F.lit(1)) * F.col("length") / block_values).cast("int").alias("blocks")
    lengths = sized.groupBy("length").agg(blocks)
    pairs = lengths.agg(F.sum(F.col("blocks").cast("long") * (F.col("blocks") + 1) / 2)).first()[0] or 0
    dealt = sized.join(lengths, "length").withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = dealt.select("row", "id", "label", "vector", "length", "block", others)
    paired = paired.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    # The work grows with the pairs, not with the bytes, so the number of tasks does too.
    paired = paired.repartition(max(1, int(pairs)), "length", "low", "high")
    found = paired.groupBy("length", "low", "high").applyInPandas(_best_of_pair(k), "row long, neighbor long, label int, similarity double")
    w = Window.partitionBy("row").orderBy(F.desc("similarity"), "neighbor")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def classify_vectors(vectors: DataFrame, k: int = 3, id_col: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """Every usable row with its ``neighbors``, best first, and the label they vote for as ``prediction``.

    Rows without a label or a usable vector are left out. Each label's vote is the
    mean similarity of its neighbours; ties go to the better-placed one. A row
    without others to compare with has no neighbours and no prediction.
    """
    usable = vectors.where(F.col(label).isNotNull() & is_usable(F.col(vector)))
    columns = [F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"), F.col(vector).cast("array<double>").alias("vector")]
    rows = write_and_reload(usable.select(F.monotonically_increasing_id().alias("row"), *columns), "vectors")
    found = write_and_reload(nearest_vectors(rows, k), "vector_neighbors")
    listed = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "neighbor")))["neighbor"].alias("neighbors"))
    none = F.array().cast("array<bigint>")
    return (
        rows.select("row", "id", "label")
        .join(listed, "row", "left")
        .join(knn_vote(found, "row").drop("vote"), "row", "left")
        .select(F.col("id").alias(id_col), F.col("label").alias(label), F.coalesce("neighbors", none).alias("neighbors"), "prediction")
    )
