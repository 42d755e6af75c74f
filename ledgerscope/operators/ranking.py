"""Ranks and running totals over a whole table without a single-task window."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint, persist

_LOW33 = (1 << 33) - 1


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add consecutive 1-based numbers in the given total order.

    The rows are range-partitioned on the full order (so even one heavily tied
    leading key is spread over many tasks), sorted inside each partition and
    checkpointed once. Each row's number is the row count of the partitions
    before it, a per-partition table of one row per partition, plus its place
    inside the partition.
    """
    order = list(order)
    held = persist(df)  # range partitioning reads its input twice: once to find the ranges
    spread = held.repartitionByRange(*order).sortWithinPartitions(*order)
    spread = checkpoint(spread.withColumn("_mid", F.monotonically_increasing_id()))
    held.unpersist()
    pid = F.shiftright(F.col("_mid"), 33)
    sizes = dict(spread.groupBy(pid.alias("p")).count().collect())
    offsets, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    start = F.element_at(F.array(*[F.lit(o) for o in offsets]), (pid + 1).cast("int")) if offsets else F.lit(0)
    within = F.col("_mid").bitwiseAND(F.lit(_LOW33))
    return spread.withColumn(name, (start + within + 1).cast("int")).drop("_mid")
