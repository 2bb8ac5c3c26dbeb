"""Toxicity classifier from confirmed toxic examples and unlabelled text.

Unlabelled text holds toxic documents too, so it cannot serve as the negative
class. Non-negative positive-unlabelled learning corrects for that with the
class prior p: the risk on negatives is estimated as that on unlabelled text
minus p times that on the examples, and kept from going below zero, which would
mean overfitting (Kiryo et al. 2017).

A document is the set of its words and word beginnings. Only features that are
much more frequent in the examples than in non-toxic text enter the model, so
that the length of a text does not move its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from bazaarlens.llm.storage import saved

# Bounded training sample.
MOST_EXAMPLES = 4000
MOST_UNLABELLED = 8000
# A feature must occur in this share of the examples (in LEAST_EXAMPLES at least), and so
# many times more often than in non-toxic text.
LEAST_SHARE = 0.02
LEAST_EXAMPLES = 5
LEAST_LIFT = 12.0
STEPS = 400
LEARNING_RATE = 0.05
WEIGHT_DECAY = 3e-5

_BEGINNINGS = (4, 5, 6, 7)
_WORD = re.compile(r"[^\W\d_]+")
# Cached words per worker.
_CACHED_WORDS = 500_000


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of a word and its beginnings."""
    parts = [word, *(f"{word[:k]}*" for k in _BEGINNINGS if len(word) >= k)]
    return tuple(crc32(p.encode()) for p in parts)


def text_features(text: str | None) -> np.ndarray:
    """Distinct features of a whole text, ascending."""
    found: set[int] = set()
    for word in set(_WORD.findall((text or "").lower())):
        found.update(word_features(word))
    return np.array(sorted(found), np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature hash."""

    weights: dict[int, float]
    bias: float

    def scores(self, texts: Iterator[str | None], cache: dict[str, tuple[int, ...]]) -> list[float]:
        """Probability of toxicity of each whole text; ``cache`` keeps the known features of words."""
        known, out = self.weights, []
        for text in texts:
            found: set[int] = set()
            for word in set(_WORD.findall((text or "").lower())):
                own = cache.get(word)
                if own is None:
                    own = tuple(h for h in word_features(word) if h in known)
                    if len(cache) < _CACHED_WORDS:
                        cache[word] = own
                if own:
                    found.update(own)
            out.append(self.bias + sum(known[h] for h in found))
        return (1 / (1 + np.exp(-np.clip(out, -30, 30)))).tolist()


def fit_nonnegative_pu(
    chosen: np.ndarray, examples: list[np.ndarray], unlabelled: list[np.ndarray], prior: float
) -> ToxicityModel:
    """Minimise the non-negative PU risk of a logistic model over the ``chosen`` features with Adam.

    Both sides list the chosen features of each document. With nothing to learn
    from, every text scores the prior.
    """
    weights, bias = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    if not len(chosen) or not examples or not unlabelled:
        return ToxicityModel({}, bias)

    def rows_of(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        own = [np.searchsorted(chosen, d) for d in docs]
        return np.repeat(np.arange(len(own)), [len(o) for o in own]), np.concatenate(own), len(own)

    sides = rows_of(examples), rows_of(unlabelled)
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, STEPS + 1):
        chance = []
        for row, column, n in sides:
            value = bias + np.bincount(row, weights[column], minlength=n)
            chance.append(1 / (1 + np.exp(-np.clip(value, -30, 30))))
        toxic, open_ = chance
        # d(logistic loss)/d(value): chance - 1 as a positive, chance as a negative.
        negative_risk = -np.log1p(-np.clip(open_, 0, 1 - 1e-12)).mean() + prior * np.log1p(-np.clip(toxic, 0, 1 - 1e-12)).mean()
        if negative_risk >= 0:
            slopes = (prior * (toxic - 1) - prior * toxic) / len(toxic), open_ / len(open_)
        else:
            slopes = prior * toxic / len(toxic), -open_ / len(open_)
        gradient = np.zeros(len(chosen) + 1)
        for (row, column, _), slope in zip(sides, slopes):
            gradient[:-1] += np.bincount(column, slope[row], minlength=len(chosen))
            gradient[-1] += slope.sum()
        gradient[:-1] += WEIGHT_DECAY * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(dict(zip(chosen.tolist(), weights.tolist())), float(bias))


@F.pandas_udf(ArrayType(LongType()))
def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t).astype(np.int64) for t in texts], dtype=object)


def _some_ids(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` distinct ids, the same ones on every run."""
    ids = rows.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def _telling_features(rows: DataFrame, examples: int, unlabelled: int, prior: float) -> np.ndarray:
    """Features of many examples that are rare in non-toxic text, ascending."""
    counts = rows.select("toxic", F.explode("f").alias("feature")).groupBy("feature")
    shares = counts.agg(
        F.count_if("toxic").alias("n"), (F.count_if("toxic") / examples).alias("toxic"), (F.count_if(~F.col("toxic")) / unlabelled).alias("mixed")
    )
    # The share among non-toxic documents: that in unlabelled text less what its toxic part explains.
    clean = F.greatest(F.col("mixed") - prior * F.col("toxic"), F.lit(0.0)) / (1 - prior) + 1 / unlabelled
    often = F.col("n") >= max(LEAST_EXAMPLES, LEAST_SHARE * examples)
    found = shares.where(often & (F.col("toxic") >= LEAST_LIFT * clean)).select("feature").collect()
    return np.array(sorted(r.feature for r in found), np.int64)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    most_examples: int = MOST_EXAMPLES,
    most_unlabelled: int = MOST_UNLABELLED,
) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) with the toxic rows of ``labels`` (doc_id, toxic) as examples.

    All documents are the unlabelled side, with their labels hidden. Both sides
    are bounded samples by document id. ``prior`` is the share of toxic documents; by
    default that of the labelled ones, else 5%.
    """
    if prior is None:
        prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    toxic = _some_ids(labels.where(F.col("toxic") == 1), most_examples).withColumn("toxic", F.lit(True))
    some = _some_ids(docs, most_unlabelled)
    chosen = toxic.unionByName(some.withColumn("toxic", F.lit(False)))
    # At most most_examples + most_unlabelled ids, so the broadcast is bounded.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", _features("text").alias("f"))
    rows = saved(found, "toxicity-features")
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    prior = min(max(0.05 if prior is None else prior, 1e-4), 0.999)
    sides: dict[bool, list[np.ndarray]] = {True: [], False: []}
    telling = np.array([], np.int64)
    if len(sizes) == 2:
        telling = _telling_features(rows, sizes[True], sizes[False], prior)
        known = F.lit(telling.tolist()) if len(telling) else F.array().cast("array<bigint>")
        own = rows.select("toxic", F.array_intersect("f", known.cast("array<bigint>")).alias("f"))
        for toxic_row, features in own.toPandas().itertuples(index=False):
            sides[toxic_row].append(np.sort(np.asarray(features, np.int64)))
    return fit_nonnegative_pu(telling, sides[True], sides[False], prior)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability (0 to 1) that a whole text is toxic; null and empty texts get the model's base rate."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            yield pd.Series(model.scores(texts, cache), dtype="float64")

    return score.asNondeterministic()(text)
