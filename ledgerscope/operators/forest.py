"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fitting: a deterministic, hash-based sample of ``min(max_samples, n)`` rows per
tree is drawn in Spark (one pass over the data plus a bounded pool), and each
tree is grown from its few hundred rows in one ``applyInPandas`` group.

Scoring: the forest is at most ``n_trees * (2 * max_samples - 1)`` nodes, checked
before it is broadcast as flat arrays. An Arrow-batched pandas UDF walks a whole
batch through all trees level by level with NumPy gathers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..session import ship_code
from ..sources.schemas import TREE_NODES

EULER_GAMMA = 0.5772156649

# Path lengths are summed over trees in integer units of 1e-9, so the sum is
# exact: rows with equal paths get bit-equal scores whatever the summation order.
PATH_UNITS = 1e9


def average_path_length(m) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary search tree of m rows."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out = np.where(m == 2, 1.0, out)
    big = m > 2
    safe = np.where(big, m, 3.0)
    out = np.where(big, 2.0 * (np.log(safe - 1.0) + EULER_GAMMA) - 2.0 * (safe - 1.0) / safe, out)
    return out


@dataclass
class Forest:
    """A fitted forest with its preprocessing parameters."""

    version: str
    feature_names: list[str]
    scaler_mean: list[float]
    scaler_std: list[float]
    n_trees: int
    max_samples: int
    contamination: float
    score_offset: float | None
    nodes: DataFrame  # TREE_NODES columns
    created_at: object = None
    extra: dict = field(default_factory=dict)

    def params(self) -> dict:
        return {
            "model_version": self.version,
            "feature_names": list(self.feature_names),
            "scaler_mean": [float(x) for x in self.scaler_mean],
            "scaler_std": [float(x) for x in self.scaler_std],
            "n_trees": int(self.n_trees),
            "max_samples": int(self.max_samples),
            "contamination": float(self.contamination),
            "score_offset": None if self.score_offset is None else float(self.score_offset),
        }


def forest_from_tables(model_versions: DataFrame, forest_nodes: DataFrame, version: str | None = None,
                       n_features: int | None = None) -> Forest:
    """Pick a stored model: a named version, the newest with ``n_features`` features, or the newest."""
    mv = model_versions
    if version is not None:
        mv = mv.filter(F.col("model_version") == version)
    if n_features is not None:
        mv = mv.filter(F.size("feature_names") == n_features)
    row = mv.orderBy(F.col("created_at").desc(), F.col("model_version").desc()).limit(1).collect()
    if not row:
        raise ValueError("no stored model matches")
    r = row[0]
    nodes = forest_nodes.filter(F.col("model_version") == r["model_version"]).select(
        *[f.name for f in TREE_NODES.fields]
    )
    return Forest(
        version=r["model_version"],
        feature_names=list(r["feature_names"]),
        scaler_mean=list(r["scaler_mean"]),
        scaler_std=list(r["scaler_std"]),
        n_trees=r["n_trees"],
        max_samples=r["max_samples"],
        contamination=r["contamination"],
        score_offset=r["score_offset"],
        nodes=nodes,
        created_at=r["created_at"],
    )


# ---------------------------------------------------------------- preprocessing


def scaled_columns(feature_names: Sequence[str], mean: Sequence[float], std: Sequence[float]) -> list:
    """Expressions: null or NaN replaced by the mean, then (x - mean) / std (std 0 uses 1)."""
    cols = []
    for i, name in enumerate(feature_names):
        mu = float(mean[i])
        sd = float(std[i]) if std[i] not in (None, 0) and not math.isnan(std[i]) else 1.0
        x = F.col(name).cast("double")
        x = F.when(x.isNull() | F.isnan(x), F.lit(mu)).otherwise(x)
        cols.append(((x - F.lit(mu)) / F.lit(sd)).alias(f"_x{i}"))
    return cols


def check_features(df: DataFrame, feature_names: Sequence[str]) -> None:
    """Fail when the batch does not carry every feature the model was trained on."""
    missing = [f for f in feature_names if f not in df.columns]
    if missing:
        raise ValueError(f"feature columns missing for this model: {missing}")


# ---------------------------------------------------------------- scoring


def pack_forest(nodes_pdf: pd.DataFrame, n_features: int | None = None) -> dict:
    """Lay the trees out as flat arrays for a branch-free level-by-level walk.

    Nodes are renumbered breadth-first (all roots, then all nodes of depth 1,
    ...) so that the two children of a node are adjacent (right = left + 1). A
    leaf points to itself and has split +inf, so a row that reached it stays
    there. One step is then ``idx = child[idx] + (x[feature[idx]] >= split[idx])``.

    A node counts as a split only when its feature (below ``n_features``),
    split value and both children are present and the children exist in its
    tree and are reached once; any other node ends the path as a leaf, and a
    leaf without a size counts as one row.
    """
    pdf = nodes_pdf.drop_duplicates(["tree_id", "node_id"]).sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    trees = np.sort(pdf["tree_id"].unique())
    sizes = pdf.groupby("tree_id")["node_id"].max().reindex(trees).to_numpy() + 1
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    total = int(sizes.sum())
    tree_size = pd.Series(sizes, index=trees).reindex(pdf["tree_id"]).to_numpy()
    base = pd.Series(offsets, index=trees).reindex(pdf["tree_id"]).to_numpy()
    g = base + pdf["node_id"].to_numpy()
    exists = np.zeros(total, dtype=bool)
    exists[g] = True
    lo = pdf["left_id"].to_numpy(dtype=float)
    hi = pdf["right_id"].to_numpy(dtype=float)
    fi = pdf["feature_idx"].to_numpy(dtype=float)
    sv = pdf["split_value"].to_numpy(dtype=float)
    inner = ~(np.isnan(lo) | np.isnan(hi) | np.isnan(fi) | np.isnan(sv))
    inner &= (fi >= 0) & (lo >= 0) & (hi >= 0) & (lo < tree_size) & (hi < tree_size) & (lo != hi)
    if n_features is not None:
        inner &= fi < n_features
    lo_g = np.where(inner, base + np.nan_to_num(lo).astype(np.int64), 0)
    hi_g = np.where(inner, base + np.nan_to_num(hi).astype(np.int64), 0)
    inner &= exists[lo_g] & exists[hi_g]
    internal = np.zeros(total, dtype=bool)
    feat_g = np.zeros(total, dtype=np.int64)
    split_g = np.full(total, np.inf)
    left_g = np.zeros(total, dtype=np.int64)
    right_g = np.zeros(total, dtype=np.int64)
    h_g = np.zeros(total, dtype=float)
    internal[g[inner]] = True
    feat_g[g[inner]] = fi[inner].astype(np.int64)
    split_g[g[inner]] = sv[inner]
    left_g[g[inner]] = lo_g[inner]
    right_g[g[inner]] = hi_g[inner]
    leaf_size = pdf["leaf_size"].to_numpy(dtype=float)
    leaf_size = np.where(np.isnan(leaf_size) | (leaf_size < 1), 1.0, leaf_size)
    rows_g = np.ones(total)
    rows_g[g] = leaf_size
    h_g[g] = pdf["depth"].to_numpy(dtype=float) + average_path_length(leaf_size)

    new_of = np.full(total, -1, dtype=np.int64)
    frontier = offsets[exists[offsets]]
    roots = frontier.copy()
    new_of[frontier] = np.arange(len(frontier))
    count = len(frontier)
    child = np.arange(total, dtype=np.int64)
    while len(frontier):
        parents = frontier[internal[frontier]]
        kids_l, kids_r = left_g[parents], right_g[parents]
        both = np.concatenate([kids_l, kids_r])
        uniq, seen = np.unique(both, return_counts=True)
        once = np.isin(kids_l, uniq[seen == 1]) & np.isin(kids_r, uniq[seen == 1])
        fresh = (new_of[kids_l] < 0) & (new_of[kids_r] < 0) & once
        parents, kids_l, kids_r = parents[fresh], kids_l[fresh], kids_r[fresh]
        split_g[frontier[~np.isin(frontier, parents)]] = np.inf
        if len(parents) == 0:
            break
        kids = np.stack([kids_l, kids_r], axis=1).ravel()
        new_of[kids] = count + np.arange(len(kids))
        child[new_of[parents]] = count + 2 * np.arange(len(parents))
        count += len(kids)
        frontier = kids
    used = np.flatnonzero(new_of >= 0)
    olds = used[np.argsort(new_of[used])]
    split = split_g[olds]
    leaf_new = ~np.isfinite(split)
    child = child[:count]
    child[leaf_new] = np.flatnonzero(leaf_new)
    return {
        "roots": new_of[roots],
        "feat": np.where(leaf_new, 0, feat_g[olds]),
        "split": split,
        "child": child,
        "hleaf": np.rint(h_g[olds] * PATH_UNITS).astype(np.int64),
        "leaf_rows": rows_g[olds],
        "max_depth": int(pdf["depth"].max()),
    }


def mean_path_length(X: np.ndarray, packed: dict, chunk: int = 256) -> np.ndarray:
    """Mean over trees of depth + c(leaf size) reached by each row of X (exact integer sum)."""
    roots, feat, split = packed["roots"], packed["feat"], packed["split"]
    child, hleaf = packed["child"], packed["hleaf"]
    out = np.empty(X.shape[0], dtype=float)
    for start in range(0, X.shape[0], chunk):
        x = X[start:start + chunk]
        n = x.shape[0]
        idx = np.broadcast_to(roots, (n, roots.shape[0])).copy()
        flat, rows = x.ravel(), np.arange(n)[:, None] * x.shape[1]
        for _ in range(packed["max_depth"]):
            v = flat.take(feat.take(idx) + rows)
            idx = child.take(idx) + (v >= split.take(idx))
        out[start:start + n] = hleaf.take(idx).sum(axis=1) / PATH_UNITS / roots.shape[0]
    return out


def _node_bound(n_trees: int, max_samples: int) -> int:
    return int(n_trees) * (2 * max(int(max_samples), 1) - 1)


def collect_forest(forest: Forest) -> dict:
    """Bring the forest to the driver as arrays, after checking its size bound."""
    bound = _node_bound(forest.n_trees, forest.max_samples)
    nodes = forest.nodes.limit(bound + 1).toPandas()
    if len(nodes) > bound:
        raise ValueError(f"forest {forest.version} has more than {bound} nodes")
    if nodes.empty:
        raise ValueError(f"forest {forest.version} has no nodes")
    return pack_forest(nodes, len(forest.feature_names))


def score(df: DataFrame, forest: Forest, packed: dict | Broadcast | None = None) -> DataFrame:
    """Add ``raw_score`` and ``anomaly_score`` (raw minus the stored cut-off).

    ``packed`` is the forest as arrays, where the caller has them; if they are broadcast
    already, several uses share one copy. ``df`` must carry the model's feature columns. Scaling stays in JVM
    expressions; only the scaled feature values cross to Python, in Arrow
    batches.
    """
    check_features(df, forest.feature_names)
    spark = df.sparkSession
    ship_code(spark)
    packed = packed if packed is not None else collect_forest(forest)
    bc = packed if isinstance(packed, Broadcast) else spark.sparkContext.broadcast(packed)
    cn = float(average_path_length(forest.max_samples))
    k = len(forest.feature_names)

    @F.pandas_udf(T.DoubleType())
    def _path(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        arrays = bc.value
        for pdf in batches:
            X = pdf.to_numpy(dtype=float).reshape(len(pdf), k)
            yield pd.Series(mean_path_length(X, arrays))

    x = F.struct(*scaled_columns(forest.feature_names, forest.scaler_mean, forest.scaler_std))
    out = df.withColumn("_h", _path(x))
    out = out.withColumn("raw_score", F.pow(F.lit(2.0), -F.col("_h") / F.lit(cn if cn > 0 else 1.0)))
    offset = forest.score_offset if forest.score_offset is not None else 0.0
    return out.withColumn("anomaly_score", F.col("raw_score") - F.lit(float(offset))).drop("_h")


# ---------------------------------------------------------------- fitting


def _unit_hash(*cols) -> F.Column:
    """A uniform number in [0, 1) from a 64-bit hash of the arguments."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / float(1 << 53)


def _candidate_trees(key: str, seed: int, n_trees: int, p: float) -> F.Column:
    """The trees that a row is a candidate for, each with probability ``p``.

    One hash gives the first of them directly (the waiting time until a first
    success), so most rows of a large table drop out after one test. Only the trees
    after the first are tested one by one.
    """
    if p >= 1.0:
        return F.sequence(F.lit(0), F.lit(n_trees - 1))
    u = F.greatest(_unit_hash(F.lit(seed), F.lit(-1), F.col(key)), F.lit(2.0 ** -53))
    first = F.floor(F.log(u) / math.log1p(-p)).cast("int")
    later = F.when(first + 1 < n_trees, F.sequence(first + 1, F.lit(n_trees - 1))).otherwise(F.array().cast("array<int>"))
    tested = F.filter(later, lambda t: _unit_hash(F.lit(seed), t, F.col(key)) < F.lit(p))
    return F.when(first < n_trees, F.concat(F.array(first), tested)).otherwise(F.array().cast("array<int>"))


def sample_trees(rows: DataFrame, n_trees: int, max_samples: int, seed: int, key: str = "invoice_id",
                 n_rows: int | None = None) -> DataFrame:
    """Per tree, a random ``min(max_samples, n)`` of all rows, chosen by hashes of (seed, tree, key).

    Every row can reach every tree, whatever the table's size. A row is a candidate
    for each tree with a probability that leaves about four times as many candidates
    as a tree needs, and a window per tree keeps those with the lowest hash. If a tree
    ends short, the probability is doubled. Output: ``tree_id`` plus the input columns.
    """
    n = rows.count() if n_rows is None else n_rows
    psi = min(max_samples, n)
    p = min(1.0, 4.0 * psi / max(n, 1))
    lowest = Window.partitionBy("tree_id").orderBy("_h", key)
    while True:
        fanned = rows.withColumn("tree_id", F.explode(_candidate_trees(key, seed, n_trees, p)))
        fanned = fanned.withColumn("_h", F.xxhash64(F.lit(seed), F.col("tree_id"), F.col(key)))
        picked = fanned.withColumn("_rk", F.row_number().over(lowest)).filter(F.col("_rk") <= psi).drop("_rk", "_h").persist()
        counts = dict(picked.groupBy("tree_id").count().collect())
        if p >= 1.0 or (len(counts) == n_trees and min(counts.values()) == psi):
            return picked
        picked.unpersist()
        p = min(1.0, 2 * p)


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; rows of (node_id, depth, feature, split, left, right, leaf_size)."""
    nodes: list[list] = []
    stack = [(np.arange(X.shape[0]), 0, 0)]
    nodes.append(None)
    while stack:
        idx, depth, nid = stack.pop()
        sub = X[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes[nid] = [nid, depth, None, None, None, None, len(idx)]
            continue
        lo = sub.min(axis=0)
        hi = sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if varying.size == 0:
            nodes[nid] = [nid, depth, None, None, None, None, len(idx)]
            continue
        f = int(varying[rng.integers(varying.size)])
        s = float(rng.uniform(lo[f], hi[f]))
        while s <= lo[f]:
            s = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < s
        lid, rid = len(nodes), len(nodes) + 1
        nodes.extend([None, None])
        nodes[nid] = [nid, depth, f, s, lid, rid, None]
        stack.append((idx[~go_left], depth + 1, rid))
        stack.append((idx[go_left], depth + 1, lid))
    return [tuple(n) for n in nodes]


def fit_trees(samples: DataFrame, feature_cols: Sequence[str], max_samples: int, seed: int,
              key: str = "invoice_id") -> DataFrame:
    """Grow one tree per ``tree_id`` group of sampled, scaled rows (nulls already filled)."""
    cols = list(feature_cols)
    ship_code(samples.sparkSession)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key, kind="mergesort")
        tree_id = int(pdf["tree_id"].iloc[0])
        X = pdf[cols].to_numpy(dtype=float)
        psi = max(len(pdf), 1)
        depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
        rng = np.random.default_rng([int(seed), tree_id])
        rows = grow_tree(X, rng, depth)
        out = pd.DataFrame(rows, columns=["node_id", "depth", "feature_idx", "split_value", "left_id", "right_id", "leaf_size"])
        out.insert(0, "tree_id", tree_id)
        for c in ("feature_idx", "left_id", "right_id", "leaf_size"):
            out[c] = out[c].astype("Int32")
        return out

    return samples.select("tree_id", key, *cols).groupBy("tree_id").applyInPandas(grow, schema=TREE_NODES)


def fit_forest(scaled: DataFrame, feature_names: Sequence[str], mean: Sequence[float], std: Sequence[float],
               n_trees: int = config.N_TREES, max_samples: int = config.MAX_SAMPLES,
               contamination: float = config.CONTAMINATION, seed: int = config.SEED,
               version: str = "unversioned", key: str = "invoice_id") -> Forest:
    """Fit a forest on scaled feature columns named ``_x0``, ``_x1``, ... (no nulls).

    The returned nodes are materialised once; the cut-off is left unset (see
    ``training.fit_threshold``).
    """
    spark: SparkSession = scaled.sparkSession
    cols = [f"_x{i}" for i in range(len(feature_names))]
    n = scaled.count()
    if n == 0:
        raise ValueError("no training rows")
    psi = min(max_samples, n)
    samples = sample_trees(scaled.select(key, *cols), n_trees, max_samples, seed, key, n_rows=n)
    trees = fit_trees(samples, cols, psi, seed, key).toArrow()
    samples.unpersist()
    forest = Forest(
        version=version,
        feature_names=list(feature_names),
        scaler_mean=list(mean),
        scaler_std=list(std),
        n_trees=n_trees,
        max_samples=psi,
        contamination=contamination,
        score_offset=None,
        nodes=spark.createDataFrame(trees, schema=TREE_NODES),
    )
    forest.extra["packed"] = spark.sparkContext.broadcast(pack_forest(trees.to_pandas()))
    return forest
