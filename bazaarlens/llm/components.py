"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with a link; root is the smallest node reachable.

    ``edges`` has two columns of one type. Alternates the large-star and
    small-star steps, which halve distances, until the links form stars. Each
    step takes minima by node with partial aggregation and never gathers a
    node's neighbours, so a node with very many links is no hot spot.
    """
    a, b = edges.columns
    links = saved(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
        "links",
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        large = (
            both.join(least, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        moved = large.join(low, "node").where(F.col("root") != F.col("low"))
        small = moved.select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = saved(small.unionByName(low.withColumnRenamed("low", "root")).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
