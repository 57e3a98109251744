"""Connected components of a link table, without gathering any node's links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links (a, b)`` with the smallest node it can reach.

    Alternates large-star and small-star steps: each node hands its larger neighbours,
    then its smaller ones, to the smallest neighbour known, until only stars are left.
    Minima are taken by pre-aggregated sums of a node's links, so a node may have any
    number of them.  Returns ``node, label`` for every node that has a link.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.where("a <> b").select(high, low).distinct())
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        handed = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(handed.unionByName(least.withColumnRenamed("m", "b")).distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return leaves.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
