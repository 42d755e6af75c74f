"""Suspicion that spreads from confirmed anomalies over shared approvals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint

SPREAD = 0.85
STEPS = 36  # each leaves 0.56 of the error, so a billionth of it is left
_AT_ONCE = 6  # steps between checkpoints


def suspicion(invoices: DataFrame, spread: float = SPREAD, steps: int = STEPS) -> DataFrame:
    """``node_kind``, ``node``, ``n_invoices``, ``n_confirmed``, ``suspicion`` and ``lift`` of every approver and vendor.

    A node keeps the part 1 - ``spread`` of its share in the confirmed invoices and gets the rest
    from its neighbours, each of which divides its own suspicion by common invoices. These
    equations are solved for all nodes at once by Chebyshev steps. A step is one join of
    the links with the nodes and one sum, so an approver with very many vendors is no problem.
    ``lift`` compares the suspicion with the node's share in all invoices. Both are null without confirmed invoices.
    """
    links = checkpoint(invoices.groupBy("approver", "vendor_key").agg(
        F.count("*").alias("n"), F.count_if(F.col("is_anomaly") == 1).alias("confirmed")))
    approver, vendor = (F.struct(F.lit(kind).alias("kind"), F.col(column).alias("name"))
                        for kind, column in (("approver", "approver"), ("vendor", "vendor_key")))
    both = links.select("n", "confirmed", approver.alias("a"), vendor.alias("b"))
    both = both.unionByName(both.select("n", "confirmed", F.col("b").alias("a"), F.col("a").alias("b")))
    nodes = checkpoint(both.groupBy("a").agg(F.sum("n").alias("n_invoices"), F.sum("confirmed").alias("n_confirmed")))
    whole, total = nodes.agg(F.sum("n_invoices"), F.sum("n_confirmed")).first()
    if not total:
        none = F.lit(None).cast("double")
        return nodes.select(F.col("a.kind").alias("node_kind"), F.col("a.name").alias("node"), "n_invoices", "n_confirmed",
                            none.alias("suspicion"), none.alias("lift"))
    start = (1 - spread) * F.col("n_confirmed") / total
    # a link from each node to itself carries the node's own values to the next step
    paths = checkpoint(both.select("a", "b", "n").join(nodes, "a").select("a", "b", (spread * F.col("n") / F.col("n_invoices")).alias("part"))
                       .unionByName(nodes.select("a", F.col("a").alias("b"), F.lit(None).cast("double").alias("part"))))
    state = nodes.select("a", start.alias("start"), start.alias("x"), F.lit(0.0).alias("before"))
    weight = 2 / (2 - spread**2)
    for step in range(1, steps + 1):
        own = {c: F.max(F.when(F.col("part").isNull(), F.col(c))) for c in ("start", "x", "before")}
        received = F.coalesce(F.sum(F.col("part") * F.col("x")), F.lit(0.0))
        state = paths.join(state, "a").groupBy("b").agg(received.alias("received"), *(c.alias(n) for n, c in own.items())).select(
            F.col("b").alias("a"), "start",
            (weight * (F.col("start") + F.col("received") - F.col("before")) + F.col("before")).alias("after"), F.col("x").alias("before"),
        ).withColumnRenamed("after", "x")
        weight = 1 / (1 - spread**2 * weight / 4)
        if step % _AT_ONCE == 0:
            state = checkpoint(state)
    return nodes.join(state.select("a", "x"), "a").select(
        F.col("a.kind").alias("node_kind"), F.col("a.name").alias("node"), "n_invoices", "n_confirmed", F.col("x").alias("suspicion"),
        (F.col("x") * whole / F.col("n_invoices")).alias("lift"))
