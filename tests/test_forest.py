"""Isolation forest: a hand-built tree scores as calculated; fitting is deterministic and sane."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerscope.operators.forest import Forest, average_path_length, mean_path_length, pack_forest, sample_trees, score
from ledgerscope.sources.schemas import TREE_NODES


def test_average_path_length():
    assert average_path_length(1) == 0 and average_path_length(2) == 1
    m = 256
    assert average_path_length(m) == pytest.approx(2 * (math.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m)


def hand_tree(spark):
    # tree 0: root splits feature 0 at 0.5; left leaf (depth 1, 3 rows); right splits feature 1 at 2.0
    rows = [
        (0, 0, 0, 0, 0.5, 1, 2, None),
        (0, 1, 1, None, None, None, None, 3),
        (0, 2, 1, 1, 2.0, 3, 4, None),
        (0, 3, 2, None, None, None, None, 1),
        (0, 4, 2, None, None, None, None, 4),
        (1, 0, 0, None, None, None, None, 8),
    ]
    return spark.createDataFrame(rows, TREE_NODES)


def test_hand_built_forest_scores(spark):
    nodes = hand_tree(spark)
    forest = Forest("hand", ["a", "b"], [0.0, 0.0], [1.0, 1.0], 2, 8, 0.1, 0.25, nodes)
    df = spark.createDataFrame([("x", 0.1, 9.0), ("y", 0.9, 1.0), ("z", 0.9, 3.0), ("n", None, 3.0)],
                               "invoice_id string, a double, b double")
    got = {r.invoice_id: r for r in score(df, forest).collect()}
    c8 = average_path_length(8)

    def expect(h0):
        h = (h0 + (0 + average_path_length(8))) / 2
        return 2 ** (-h / c8)

    assert got["x"].raw_score == pytest.approx(expect(1 + average_path_length(3)))
    assert got["y"].raw_score == pytest.approx(expect(2 + average_path_length(1)))
    assert got["z"].raw_score == pytest.approx(expect(2 + average_path_length(4)))
    # a null takes the feature mean (0), which is below the root split
    assert got["n"].raw_score == pytest.approx(expect(1 + average_path_length(3)))
    assert got["x"].anomaly_score == pytest.approx(got["x"].raw_score - 0.25)


def test_vectorised_walk_matches_row_by_row():
    rng = np.random.default_rng(3)
    rows = []
    for t in range(5):
        rows.append((t, 0, 0, t % 2, 0.0, 1, 2, None))
        rows.append((t, 1, 1, None, None, None, None, 5))
        rows.append((t, 2, 1, (t + 1) % 2, 0.3, 3, 4, None))
        rows.append((t, 3, 2, None, None, None, None, 2))
        rows.append((t, 4, 2, None, None, None, None, 1))
    pdf = pd.DataFrame(rows, columns=[f.name for f in TREE_NODES.fields])
    packed = pack_forest(pdf)
    X = rng.normal(size=(50, 2))
    got = mean_path_length(X, packed)
    by_tree = {t: g.set_index("node_id") for t, g in pdf.groupby("tree_id")}
    for i, x in enumerate(X):
        hs = []
        for t, g in by_tree.items():
            n = 0
            while not pd.isna(g.loc[n, "feature_idx"]):
                n = int(g.loc[n, "left_id"] if x[int(g.loc[n, "feature_idx"])] < g.loc[n, "split_value"] else g.loc[n, "right_id"])
            hs.append(g.loc[n, "depth"] + average_path_length(g.loc[n, "leaf_size"]))
        assert got[i] == pytest.approx(np.mean(hs))


def training_frame(spark, n=3000, parts=4):
    rng = np.random.default_rng(11)
    X = rng.normal(size=(n, 3))
    X[:60] += 6.0  # a few far-away rows
    pdf = pd.DataFrame({"invoice_id": [f"INV-{i:06d}" for i in range(n)], "a": X[:, 0], "b": X[:, 1], "c": X[:, 2]})
    return spark.createDataFrame(pdf).repartition(parts)


def test_damaged_split_nodes_end_the_path(spark):
    # node 2 lost its right child and node 3 its size: node 2 becomes a leaf of one row
    rows = [
        (0, 0, 0, 0, 0.5, 1, 2, None),
        (0, 1, 1, None, None, None, None, 3),
        (0, 2, 1, 1, 2.0, 3, None, None),
        (0, 3, 2, None, None, None, None, None),
    ]
    nodes = spark.createDataFrame(rows, TREE_NODES)
    forest = Forest("damaged", ["a", "b"], [0.0, 0.0], [1.0, 1.0], 1, 4, 0.1, 0.0, nodes)
    df = spark.createDataFrame([("x", 0.9, 1.0), ("y", 0.1, 1.0)], "invoice_id string, a double, b double")
    got = {r.invoice_id: r.raw_score for r in score(df, forest).collect()}
    c4 = average_path_length(4)
    assert got["x"] == pytest.approx(2 ** (-(1 + average_path_length(1)) / c4))
    assert got["y"] == pytest.approx(2 ** (-(1 + average_path_length(3)) / c4))


def test_rows_from_all_of_a_large_table_reach_the_trees(spark):
    rows = spark.range(60_000).select(F.col("id").alias("invoice_id"))
    picked = sample_trees(rows, n_trees=50, max_samples=64, seed=7).toPandas()
    assert (picked.groupby("tree_id")["invoice_id"].nunique() == 64).all() and picked["tree_id"].nunique() == 50
    # 3200 draws from 60000 rows: nearly all different, spread evenly, and every tree has its own
    assert picked["invoice_id"].nunique() > 3000
    tenths = (picked["invoice_id"] // 6000).value_counts()
    assert len(tenths) == 10 and tenths.min() > 240 and tenths.max() < 400
    assert sample_trees(rows.limit(5), n_trees=3, max_samples=64, seed=7).count() == 15
