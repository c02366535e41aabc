"""Connected components of a large graph, by rewiring edges towards the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.session import cut_lineage


def _smallest(pairs: DataFrame) -> DataFrame:
    """Each pair (u, v) with m, the smallest node among u and all its partners."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component): the smallest node that each node of `edges` (a, b: long) is linked to.

    Every round replaces edges by edges to smaller nodes and keeps their number from growing, so a node
    with very many edges is only ever aggregated, never gathered.  Pairs with a null or with equal ends
    are dropped; a node without other edges is not in the result.  Each round is checkpointed.
    """
    now = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
           .where("a is not null and b is not null and a <> b").distinct())
    now, before = cut_lineage(now), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct())
        before = state
        both = now.union(now.select("v", "u"))
        far = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _smallest(far)
        now = cut_lineage(near.select("u", F.col("m").alias("v"))
                          .union(near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct())
