"""Searches over vectors, against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm.graph_search import build_index, nearest
from ledgerscope.llm.topk_search import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, id string, score int, block string"
ODD = [(9001, None), (9002, []), (9003, [1.0, None, 1.0, 1.0]), (9004, [1.0, math.nan, 1.0, 1.0]),
       (9005, [math.inf, 1.0, 1.0, 1.0]), (None, [1.0, 1.0, 1.0, 1.0])]


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1, "y") for i, v in rows], SCHEMA)


def vectors(n, seed=0, dim=4):
    """Random rows of which a third are one and the same vector."""
    rng = np.random.default_rng(seed)
    same = rng.normal(size=dim)
    return [(i, (same if i % 3 == 0 else rng.normal(size=dim)).astype(np.float32).tolist()) for i in range(n)]


def expected(rows, score, k, queries):
    out = set()
    for q, a in rows:
        if q in queries:
            best = sorted((-score(a, b), i) for i, b in rows if i != q)[:k]
            out |= {(q, rank, i) for rank, (_, i) in enumerate(best, 1)}
    return out


def found(df):
    return {(r["query_id"], r["rank"], r["candidate_id"]) for r in df.collect()}


def test_exact_top_k_equals_brute_force_with_ties_and_odd_rows(spark):
    rows = vectors(150)
    steps = {i: [math.floor(4 * x) for x in v] for i, v in rows}
    want = expected([(i, steps[i]) for i, _ in rows], lambda a, b: sum(x * y for x, y in zip(a, b)), 5,
                    {i for i, _ in rows if i % 10 == 0})
    got = exact_top_k(table(spark, rows + ODD), F.col("vec_id") % 10 == 0, 5, scale=4.0, block_rows=40)
    assert found(got) == want


def test_exact_top_k_returns_all_candidates_if_there_are_fewer(spark):
    rows = [(0, [1.0, 0.0]), (1, [-5.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0, 1.0])]
    got = exact_top_k(table(spark, rows), F.col("vec_id") == 0, 5)
    assert found(got) == {(0, 1, 2), (0, 2, 1)}


@pytest.mark.parametrize("rows", [[], ODD])
def test_searches_without_usable_vectors_are_empty(spark, rows):
    df = table(spark, rows)
    assert exact_top_k(df, F.col("vec_id") > 0, 5).count() == 0
    assert nearest(build_index(df, 6), df, 5).count() == 0


def test_graph_search_finds_nine_of_ten_nearest_in_order_of_cosine(spark):
    rows = vectors(1200, seed=1, dim=16)
    queries = {i for i, _ in rows if i % 25 == 0}
    unit = {i: np.array(v, dtype=float) / np.linalg.norm(np.array(v, dtype=float)) for i, v in rows}
    df = table(spark, rows + ODD + [(9006, [0.0] * 16)])
    got = nearest(build_index(df, 6, shard_rows=400), df.where(F.col("vec_id") % 25 == 0), 5).collect()
    assert {r["query_id"] for r in got} == queries
    hits = 0
    for q in queries:
        own = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(r["candidate_id"] != q and abs(r["score"] - unit[q] @ unit[r["candidate_id"]]) < 1e-9 for r in own)
        assert [(-r["score"], r["candidate_id"]) for r in own] == sorted((-r["score"], r["candidate_id"]) for r in own)
        fifth = sorted((unit[q] @ v for i, v in unit.items() if i != q), reverse=True)[4]
        hits += sum(r["score"] >= fifth - 1e-9 for r in own)
    assert hits >= 0.9 * 5 * len(queries)


def test_equal_vectors_rank_by_id(spark):
    df = table(spark, [(i, [1.0, 2.0]) for i in range(20)])
    got = nearest(build_index(df, 4), df.where("vec_id in (0, 9)"), 3)
    assert found(got) == {(0, 1, 1), (0, 2, 2), (0, 3, 3), (9, 1, 0), (9, 2, 1), (9, 3, 2)}


def test_graph_search_reaches_every_one_of_many_tight_clusters(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    points = centres[np.arange(1200) % 12] + 0.001 * rng.normal(size=(1200, 24))
    df = table(spark, [(i, v) for i, v in enumerate(points.tolist())])
    got = nearest(build_index(df, 6), df.where("vec_id % 25 = 0"), 5).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    fifth = {q: np.sort(np.delete(unit @ unit[q], q))[-5] for q in range(0, 1200, 25)}
    assert sum(r["score"] >= fifth[r["query_id"]] - 1e-14 for r in got) >= 0.9 * 5 * len(fifth)
