"""How far the values of a feature have moved from those of another period."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_code

STEPS = 400  # a distance is off by less than one part in so many, and the error of the quantiles


def distribution_distance(base: DataFrame, other: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """Per ``group`` of ``other`` and feature: rows, share of nulls, and the largest gap to the distribution of ``base``.

    The gap is that between the shares of values up to a number, for the number where it is
    largest (Kolmogorov-Smirnov). Both sides are counted between and at quantiles of ``base``,
    so only counts are shuffled. It is null where one side has no values. NaN counts as null.
    """
    ship_code(base.sparkSession)
    names = list(features)
    clean = [F.when(~F.isnan(n), F.col(n)).alias(n) for n in names]
    shares = [i / STEPS for i in range(STEPS + 1)]
    found = base.select(*clean).agg(*(F.percentile_approx(n, shares, 20 * STEPS).alias(n) for n in names)).first()
    edges = [np.unique(found[n] or []) for n in names]

    @F.pandas_udf("array<int>")
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        """Twice the number of edges below a value, plus one if it equals the next edge; -1 for null."""
        for pdf in batches:
            places = []
            for name, cuts in zip(names, edges):
                x = pdf[name].to_numpy(dtype=float)
                low = np.searchsorted(cuts, x, side="left")
                places.append(np.where(np.isnan(x), -1, low + np.searchsorted(cuts, x, side="right")))
            yield pd.Series(list(np.stack(places, axis=1).astype(np.int32)))

    def counted(rows: DataFrame, *key: str) -> DataFrame:
        placed = rows.select(*key, place(F.struct(*clean)).alias("p"))
        return placed.select(*key, F.posexplode("p").alias("f", "place")).groupBy(*key, "f", "place").agg(F.count("*").alias("n"))

    # a place of one side only is one where the other's share stays as it is
    groups = other.select(group).distinct()
    ours = counted(other, group).select(group, "f", "place", F.col("n").alias("own"), F.lit(0).alias("base"))
    theirs = groups.join(F.broadcast(counted(base))).select(group, "f", "place", F.lit(0).alias("own"), F.col("n").alias("base"))
    both = ours.unionByName(theirs).groupBy(group, "f", "place").agg(F.sum("own").alias("own"), F.sum("base").alias("base"))
    whole = Window.partitionBy(group, "f")
    upto = whole.orderBy("place")
    valued = F.col("place") >= 0

    def share(side: str) -> F.Column:
        values = F.when(valued, F.col(side))
        return F.sum(values).over(upto) / F.nullif(F.sum(values).over(whole), F.lit(0))

    gaps = both.select(group, "f", "place", "own", F.when(valued, F.abs(share("own") - share("base"))).alias("gap"))
    name = F.element_at(F.array(*map(F.lit, names)), F.col("f") + 1)
    return gaps.groupBy(group, "f").agg(
        F.sum("own").alias("n_rows"), (F.sum(F.when(~valued, F.col("own")).otherwise(0)) / F.sum("own")).alias("null_share"),
        F.max("gap").alias("distance")).select(group, name.alias("feature"), "n_rows", "null_share", "distance")
