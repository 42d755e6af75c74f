"""How much each feature adds to an invoice's anomaly score.

Down a tree, every split changes how long the path to a leaf is expected to be. That change
is credited to the feature the split looks at. Over all trees the credits add up to
the expected path length less the invoice's own: what makes the invoice easy to isolate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_code
from .forest import PATH_UNITS, Forest, check_features, collect_forest, scaled_columns


def expected_lengths(packed: dict) -> np.ndarray:
    """Mean path length of the leaves below each node, weighted by their training rows."""
    child, rows = packed["child"], packed["leaf_rows"].copy()
    lengths = packed["hleaf"] / PATH_UNITS
    inner = np.flatnonzero(child != np.arange(len(child)))
    for node in inner[::-1].tolist():  # children are numbered after their parents
        low = child[node]
        rows[node] = rows[low] + rows[low + 1]
        lengths[node] = (rows[low] * lengths[low] + rows[low + 1] * lengths[low + 1]) / rows[node]
    return lengths


def path_contributions(X: np.ndarray, packed: dict, expected: np.ndarray, chunk: int = 1024) -> np.ndarray:
    """Contribution of each feature (column) to the score of each row of scaled features."""
    feat, split, child, roots = packed["feat"], packed["split"], packed["child"], packed["roots"]
    out = np.zeros(X.shape)
    for start in range(0, len(X), chunk):
        x = X[start:start + chunk]
        rows = np.arange(len(x))[:, None]
        node = np.broadcast_to(roots, (len(x), len(roots))).copy()
        for _ in range(packed["max_depth"]):
            by = feat[node]
            after = child[node] + (x[rows, by] >= split[node])
            credit = expected[node] - expected[after]
            out[start:start + chunk] += np.bincount((rows * x.shape[1] + by).ravel(), credit.ravel(), x.size).reshape(x.shape)
            node = after
    return out / len(roots)


def attribute(df: DataFrame, forest: Forest, key: str = "invoice_id") -> DataFrame:
    """``key``, ``feature``, ``feature_value`` and ``contribution``, one row per row of ``df`` and feature of the model."""
    names = forest.feature_names
    check_features(df, names)
    ship_code(df.sparkSession)
    packed = collect_forest(forest)
    shared = df.sparkSession.sparkContext.broadcast((packed, expected_lengths(packed)))

    @F.pandas_udf("array<double>")
    def contributions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for pdf in batches:
            yield pd.Series(list(path_contributions(pdf.to_numpy(dtype=float).reshape(len(pdf), len(names)), *shared.value)))

    scaled = F.struct(*scaled_columns(names, forest.scaler_mean, forest.scaler_std))
    values = F.array(*(F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("feature_value")) for n in names))
    rows = df.select(key, values.alias("values"), contributions(scaled).alias("contributions"))
    return rows.select(key, F.explode(F.arrays_zip("values", "contributions")).alias("x")).select(
        key, "x.values.feature", "x.values.feature_value", F.col("x.contributions").alias("contribution"))
