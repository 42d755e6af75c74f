"""Approximate nearest neighbours by cosine, on a pruned directed graph for each shard.

Vectors are spread over shards of bounded size. In each shard a graph is built: a greedy
search for a new vector proposes its neighbours, and pruning keeps an edge only if no kept
neighbour is much closer to the other end, so the edges point in different directions.
Reverse edges are added and pruned alike. A query walks every shard's graph with a beam,
and the best of all shards are ranked by their exact cosine.

Tight clusters have few or no edges between them, so no walk from a single point reaches them
all. Each walk therefore starts from the nearest of many entry points spread over the shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType
from pyspark.sql.window import Window

from ..session import checkpoint, ship_code
from .vectors import block_count, matrix, spread, usable

SHARD_ROWS = 8192
DEGREE = 24
BEAM = 64
RELAX = 1.44  # squared distances: an edge is dropped if a kept neighbour is 1.2 times closer
_BATCH = 512
_STARTS = 16  # entry points that a walk starts from


def _squares(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances taken from differences, as a product of unit vectors can't tell very near ones apart."""
    apart = vectors - to[:, None]
    return np.einsum("bmd,bmd->bm", apart, apart)


def _distances(points: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distance from each row's ``to`` to its points ``at`` (-1: none)."""
    return np.where(at >= 0, _squares(points[at], to), np.inf).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph for many queries at once.

    Returns the ``beam`` nearest points found for each query, nearest first, and the points
    whose edges it followed (both with -1 for none).
    """
    n = len(queries)
    nodes = np.full((n, beam), -1, dtype=np.int32)
    starts = min(_STARTS, beam, len(entries))
    nodes[:, :starts] = entries[np.argpartition(-(queries @ points[entries].T), starts - 1, axis=1)[:, :starts]]
    distance = _distances(points, nodes, queries)
    done = nodes < 0
    followed = []
    while not done.all():
        at = np.argmin(done, axis=1)
        active = ~done[np.arange(n), at]
        here = np.where(active, nodes[np.arange(n), at], -1)
        done[np.arange(n), at] = True
        followed.append(here)
        new = np.where(active[:, None], edges[here], -1)
        new = np.where((new[:, :, None] == nodes[:, None, :]).any(axis=2), -1, new)
        all_nodes = np.concatenate((nodes, new), axis=1)
        all_distance = np.concatenate((distance, _distances(points, new, queries)), axis=1)
        all_done = np.concatenate((done, new < 0), axis=1)
        order = np.argsort(all_distance, axis=1, kind="stable")[:, :beam]
        nodes, distance, done = (np.take_along_axis(x, order, axis=1) for x in (all_nodes, all_distance, all_done))
    return nodes, np.stack(followed, axis=1)


def prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """The edges to keep for each of the points ``own`` among its candidates (-1: none)."""
    candidates = np.where(candidates == own[:, None], -1, candidates)
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    distance = _distances(points, candidates, points[own])
    vectors = points[candidates]
    kept = np.full((len(own), degree), -1, dtype=np.int32)
    row = np.arange(len(own))
    for i in range(degree):
        nearest = np.argmin(distance, axis=1)
        alive = np.isfinite(distance[row, nearest])
        if not alive.any():
            break
        kept[:, i] = np.where(alive, candidates[row, nearest], -1)
        between = _squares(vectors, vectors[row, nearest])
        distance[RELAX * between <= distance] = np.inf
        distance[row, nearest] = np.inf
    return kept


def _add_reverse_edges(points: np.ndarray, edges: np.ndarray, sources: np.ndarray) -> None:
    """Give every new neighbour an edge back, pruning where it would have too many."""
    start = np.repeat(sources, edges.shape[1])
    end = edges[sources].ravel()
    start, end = start[end >= 0], end[end >= 0]
    order = np.argsort(end, kind="stable")
    start, end = start[order], end[order]
    targets, first, counts = np.unique(end, return_index=True, return_counts=True)
    for begin in range(0, len(targets), _BATCH):
        part = slice(begin, begin + _BATCH)
        more = np.full((len(targets[part]), counts[part].max()), -1, dtype=np.int32)
        for i, (a, n) in enumerate(zip(first[part], counts[part])):
            more[i, :n] = start[a:a + n]
        edges[targets[part]] = prune(points, targets[part], np.concatenate((edges[targets[part]], more), axis=1),
                                     edges.shape[1])


def build_graph(points: np.ndarray, degree: int, beam: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Edges of each unit vector, and the points where searches enter.

    Points come in batches that double in size, so early ones already find neighbours. A
    second round over all points mends what the first ones couldn't know.
    """
    edges = np.full((len(points), degree), -1, dtype=np.int32)
    order = np.random.default_rng(seed).permutation(len(points)).astype(np.int32)
    entries = np.sort(order[:math.ceil(8 * math.sqrt(len(points)))])
    for _ in range(2):
        begin, size = 0, 1
        while begin < len(order):
            batch = order[begin:begin + size]
            nodes, followed = beam_search(points, edges, entries, points[batch], beam)
            edges[batch] = prune(points, batch, np.concatenate((nodes, followed, edges[batch]), axis=1), degree)
            _add_reverse_edges(points, edges, batch)
            begin, size = begin + size, min(2 * size, _BATCH)
    return edges, entries


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_index(vectors: DataFrame, keep_copies: int, id_col: str = "vec_id", vector_col: str = "embedding",
                shard_rows: int = SHARD_ROWS, degree: int = DEGREE, beam: int = BEAM) -> DataFrame:
    """A graph over all vectors, one row for each different vector.

    Equal vectors share a node, which keeps their ``keep_copies`` smallest ids. A search for
    fewer neighbours than that never needs the others. Vectors that are null, empty, zero or
    have null or non-finite components are left out.
    """
    ship_code(vectors.sparkSession)
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: x.cast("double") + 0.0).alias("v")
    ).where(F.exists("v", lambda x: x != 0))
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    nodes = checkpoint(rows.withColumn("place", place).where(F.col("place") <= keep_copies)
                       .groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("copies"))
                       .select(F.element_at("copies", 1).alias("id"), "copies", "v", F.size("v").alias("dim")))
    n_shards = block_count(nodes.count(), shard_rows)

    def build(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        points = _unit(matrix(shard["v"], key[0].as_py())).astype(np.float32)
        edges, entries = build_graph(points, degree, beam)
        is_entry = np.isin(np.arange(len(points)), entries)
        edges = pa.FixedSizeListArray.from_arrays(pa.array(edges.ravel()), degree).cast(pa.list_(pa.int32()))
        return shard.append_column("edges", edges).append_column("entry", pa.array(is_entry))

    sharded = nodes.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int"))
    schema = StructType([*sharded.schema.fields, StructField("edges", ArrayType(IntegerType())), StructField("entry", BooleanType())])
    return checkpoint(sharded.groupBy("dim", "block").applyInArrow(build, schema))


def nearest(index: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
            beam: int = BEAM, query_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest vectors found for each query, all of a small index, without the query's own id.

    ``index`` must keep more than ``k`` copies. Returns ``query_id``, ``rank`` (from 1),
    ``candidate_id`` and ``score``, the cosine in double precision. Equal scores rank by id.
    """
    asked = queries.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: x.cast("double")).alias("v"),
        F.size(vector_col).alias("dim")).where(F.exists("v", lambda x: x != 0)).dropDuplicates(["id"])
    n_shards = (index.agg(F.max("block")).first()[0] or 0) + 1
    asked = spread(asked, "part", block_count(asked.count(), query_rows), "block", n_shards)

    def search(key: tuple, asked: pa.Table, shard: pa.Table) -> pa.Table:
        out = {"query_id": [], "candidate_id": [], "score": []}
        if len(asked) and len(shard):
            dim = key[0].as_py()
            shard = shard.sort_by("id")
            vectors, wanted = matrix(shard["v"], dim), matrix(asked["v"], dim)
            points = _unit(vectors).astype(np.float32)
            edges = shard["edges"].combine_chunks().flatten().to_numpy().reshape(len(points), -1)
            entries = np.flatnonzero(shard["entry"].to_numpy()).astype(np.int32)
            copies = shard["copies"].to_pylist()
            for begin in range(0, len(wanted), _BATCH):
                part = wanted[begin:begin + _BATCH]
                nodes, _ = beam_search(points, edges, entries, _unit(part).astype(np.float32), max(beam, k + 1))
                for query, vector, found in zip(asked["id"][begin:begin + _BATCH].to_pylist(), part, nodes):
                    found = found[found >= 0]
                    near = vectors[found]
                    cosine = near @ vector / (np.linalg.norm(near, axis=1) * np.linalg.norm(vector))
                    best = sorted((-s, i) for s, node in zip(cosine.tolist(), found) for i in copies[node] if i != query)[:k]
                    out["query_id"] += [query] * len(best)
                    out["candidate_id"] += [i for _, i in best]
                    out["score"] += [-s for s, _ in best]
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()),
                         "candidate_id": pa.array(out["candidate_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "candidate_id")
    return (asked.groupBy("dim", "block").cogroup(index.groupBy("dim", "block"))
            .applyInArrow(search, "query_id long, candidate_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "candidate_id", "score"))
