"""Frequent itemsets and association rules over listing transactions.

Mining uses MLlib's parallel FP-Growth: item counts in one pass, then
conditional trees built per item group across the cluster. The rule reports
(top lists, summary, metric grid) are aggregates over the rule table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.operators.summaries import range_bounds
from bazaarlens.functions.columns import equal_width_bin
from bazaarlens.session import in_parts

MIN_SUPPORT = 0.05
MIN_CONFIDENCE = 0.5
RULE_MEASURES = ("support", "confidence", "lift")
# Transactions that one task of the mining holds in memory, about 900 bytes each.
ROWS_PER_TASK = 200_000


@dataclass
class Mined:
    itemsets: DataFrame
    rules: DataFrame


def mine(tx: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> Mined:
    """Frequent itemsets (freq >= ceil(support * n)) and single-consequent rules.

    ``tx`` needs an ``items`` array without repeated items; it should be
    persisted or freshly written, as FP-Growth reads it more than once.
    """
    items = in_parts(tx.select("items"), ROWS_PER_TASK)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    itemsets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
        F.col("support").cast("double").alias("support"),
    )
    return Mined(itemsets=itemsets, rules=rules)


def _rule_key():
    return F.concat_ws(",", F.concat(F.col("antecedent"), F.col("consequent")))


def top_rules(rules: DataFrame, k: int = 20, measures: Sequence[str] = RULE_MEASURES) -> DataFrame:
    """The k strongest rules by each measure, with measure name and position.

    Ties fall to support, confidence and lift (descending) and then to the
    rule's items joined with ',' (ascending), so the lists are deterministic.
    """
    parts = []
    for m in measures:
        order = [F.desc(m), F.desc("support"), F.desc("confidence"), F.desc("lift"), F.asc("_key")]
        top = rules.withColumn("_key", _rule_key()).orderBy(*order).limit(k)
        parts.append(
            top.select(
                F.lit(m).alias("measure"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                "antecedent",
                "consequent",
                "confidence",
                "lift",
                "support",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_summary(rules: DataFrame) -> DataFrame:
    """Number of rules and the range of support, confidence and lift."""
    return rules.agg(
        F.count(F.lit(1)).alias("rules"),
        F.min("support").alias("min_support"),
        F.max("support").alias("max_support"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
        F.min("lift").alias("min_lift"),
        F.max("lift").alias("max_lift"),
    )


def rule_metric_grid(rules: DataFrame, x: str = "support", y: str = "confidence", shade: str = "lift", n: int = 20) -> DataFrame:
    """Rule counts and mean ``shade`` on an n x n equal-width grid of two measures."""
    bx = range_bounds(rules, x, n).select(F.col("_lo").alias("_xlo"), F.col("_w").alias("_xw"))
    by = range_bounds(rules, y, n).select(F.col("_lo").alias("_ylo"), F.col("_w").alias("_yw"))
    binned = rules.crossJoin(F.broadcast(bx)).crossJoin(F.broadcast(by)).select(
        equal_width_bin(F.col(x), F.col("_xlo"), F.col("_xw")).alias("x_bin"),
        equal_width_bin(F.col(y), F.col("_ylo"), F.col("_yw")).alias("y_bin"),
        F.col(shade),
    )
    return binned.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("rules"), F.avg(shade).alias(f"avg_{shade}"))
