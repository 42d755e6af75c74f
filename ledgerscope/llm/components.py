"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For each node ``u``, the smallest of it and its neighbours ``v``, beside every edge."""
    least = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest node that each node of an edge table reaches.

    ``edges`` has two columns of one orderable type; direction, repeated edges and
    loops don't matter. Returns ``node`` and ``root`` for every node that has an edge
    to another one, so an empty table gives an empty result.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one, then its smaller ones. Each round is a keyed
    minimum and an equality join over at most the edges given, and the number of
    rounds grows with the logarithm of the component size, not with its diameter.
    """
    a, b = edges.columns
    current = checkpoint(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct())
    before = None
    for _ in range(max_rounds):
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u and v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_smallest(large)
        linked = small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        current = checkpoint(linked.select("e.*").where("u > v").distinct())
        after = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = current.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
