"""Whitening and clustering of embeddings, against dense and brute-force calculations."""

import hashlib
import math

import numpy as np
import pytest

from ledgerscope.llm import jobs
from ledgerscope.llm.clustering import nearest_centroid
from ledgerscope.llm.whitening import leading_components, polar_factor
from tests.conftest import scale_folder

SCHEMA = "vec_id long, embedding array<float>, label int, x string, id int, component string, cluster string"
ODD = [(9001, None), (9002, []), (9003, [1.0, None] + [1.0] * 62), (9004, [math.nan] * 64), (9005, [math.inf] * 64)]


def embeddings(spark, folder, rows):
    """A table of embeddings with extra columns named like those of the results."""
    spark.createDataFrame([(i, v, 0, "x", 1, "y", "z") for i, v in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def finite(folder, scale):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{folder}/embeddings.parquet", columns=["vec_id", "embedding"]).to_pylist()
    return [(r["vec_id"], [math.floor(scale * c) for c in r["embedding"]]) for r in table
            if r["embedding"] and all(c is not None and math.isfinite(c) for c in r["embedding"])]


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5, 5, 1, 1, 0]), np.eye(4), np.zeros((3, 3)), np.diag([1e9, 1.0, 1e-9]), np.diag([3.0, 2.0, 1.0]),
    np.cov(np.random.default_rng(1).normal(size=(400, 40)).T), np.cov(np.random.default_rng(2).normal(size=(5, 30)).T)])
def test_components_are_eigenvectors(matrix):
    values, vectors = leading_components(matrix, 16)
    size = max(1.0, np.linalg.norm(matrix))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], atol=1e-13 * size, rtol=0)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * size, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_polar_factor_is_orthogonal_and_leaves_a_symmetric_matrix():
    a = np.random.default_rng(3).normal(size=(20, 20))
    u = polar_factor(a)
    assert np.allclose(u.T @ u, np.eye(20), atol=1e-13)
    assert np.allclose(u.T @ a, (u.T @ a).T, atol=1e-12) and np.linalg.eigvalsh(u.T @ a).min() > 0


def check_whitening(spark, folder):
    rows = [(i, [x + 1_000_000 for x in v]) for i, v in finite(folder, 64)]
    different = np.array(sorted({tuple(v) for _, v in rows}), dtype=np.int64)
    n, sums = len(different), different.sum(axis=0)
    centred = (n * different - sums) / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    result = jobs.whitened_embeddings(spark, folder).collect()
    assert len(result) == len(rows) * len(values)
    got = {}
    for r in result:
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert math.isclose(r["explained"], values[r["component"] - 1] / np.trace(covariance), rel_tol=1e-9)
        got.setdefault(r["vec_id"], {})[r["component"]] = r
    signs = None
    for i, v in rows:
        want = (np.array(v) - sums / n) @ vectors / np.sqrt(values)
        own = np.array([got[i][c]["whitened"] for c in range(1, len(values) + 1)])
        signs = np.sign(want * own) if signs is None else signs
        assert np.allclose(own * signs, want, atol=1e-6)
        assert got[i][1]["deviation"] == sum((n * x - int(s)) ** 2 for x, s in zip(v, sums))


def test_whitened_embeddings_equal_a_dense_calculation(spark):
    check_whitening(spark, scale_folder("odd"))


def test_copies_of_a_vector_count_once_for_whitening(spark, scratch):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(200)]
    check_whitening(spark, embeddings(spark, scratch, rows + [(1000 + i, rows[0][1]) for i in range(100)] + ODD))


def test_components_without_variance_have_no_whitened_value(spark, scratch):
    rows = [(1, [0.0] * 64), (2, [1.0] + [0.0] * 63), (3, [1.0] + [0.0] * 63), *ODD]
    result = jobs.whitened_embeddings(spark, embeddings(spark, scratch, rows)).collect()
    assert len(result) == 48
    assert {(r["vec_id"], abs(r["whitened"])) for r in result if r["component"] == 1} == {(1, 1.0), (2, 1.0), (3, 1.0)}
    assert all(r["whitened"] is None for r in result if r["component"] > 1)


def lloyd(rows):
    ids, x = [i for i, _ in rows], np.array([v for _, v in rows], dtype=np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:8]
    centroids = x[first]
    for step in range(11):
        distances = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < 10:
            centroids = np.array([x[nearest == c].sum(axis=0) // max(1, (nearest == c).sum()) if (nearest == c).any()
                                  else centroids[c] for c in range(len(centroids))])
    best = distances.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {(i, int(c), int(d), int(best[nearest == c].sum()), int(best.sum()), digests[c])
            for i, c, d in zip(ids, nearest, best)}


def test_clusters_equal_brute_force(spark, scratch):
    folder = scale_folder("odd")
    assert {tuple(r) for r in jobs.clustered_embeddings(spark, folder).collect()} == lloyd(finite(folder, 1024))
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-2, 3, size=64).astype(float).tolist()) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(40)]  # ties and a third of copies
    folder = embeddings(spark, scratch, rows + ODD + [(9009, [1.0] * 63)])
    assert {tuple(r) for r in jobs.clustered_embeddings(spark, folder).collect()} == lloyd(
        [(i, [math.floor(1024 * c) for c in v]) for i, v in rows])


@pytest.mark.parametrize("k, dim, high", [(1, 3, 5), (7, 1, 3), (40, 3, 4), (25, 2, 100), (8, 64, 2)])
def test_walking_the_lists_finds_the_nearest_centroid(k, dim, high):
    rng = np.random.default_rng(k)
    x, centroids = rng.integers(-high, high, size=(500, dim)), rng.integers(-high, high, size=(k, dim))
    distances = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
    number, best = nearest_centroid(x, centroids)
    assert (number == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


@pytest.mark.parametrize("rows", [[], ODD])
def test_tables_without_usable_vectors_give_empty_results(spark, scratch, rows):
    folder = embeddings(spark, scratch, rows)
    assert jobs.whitened_embeddings(spark, folder).count() == 0
    assert jobs.clustered_embeddings(spark, folder).count() == 0
