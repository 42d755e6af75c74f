"""K-means clustering of embeddings, each vector's nearest centroid found by the threshold algorithm.

For every dimension the centroids are sorted by their value there. A search walks each list
outward from the vector's own value. A centroid met for the first time gets its exact
distance. One not met in any list is at least as far away as the lists have been walked, so
the search ends once the squares of those gaps add up to more than the best distance.
Vectors are whole numbers, so that sums, distances and ties are exact on any partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..session import persist, ship_code
from .vectors import add_up, int_matrix

_HELD = 1 << 22  # numbers compared at a time
_FAR = np.int64(1 << 30)  # farther than any two components are apart


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smallest at ties) and the squared distance to it."""
    k, dim = centroids.shape
    step = max(1, _HELD // (dim * min(k, dim)))
    parts = [_walk(vectors[i:i + step], centroids) for i in range(0, len(vectors), step)]
    numbers, distances = zip(*parts) if parts else ([np.empty(0, np.int64)], [np.empty(0, np.int64)])
    return np.concatenate(numbers), np.concatenate(distances)


def _walk(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    k, dim = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    ends = np.full((1, dim), _FAR)
    values, dims = np.vstack([-ends, values, ends]), np.arange(dim)  # list places 1 to k, with a far end on each side
    above = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in dims], axis=1)
    below = above - 1
    number, best = np.full(len(vectors), k), np.full(len(vectors), np.iinfo(np.int64).max)
    met, active = np.zeros((len(vectors), k), bool), np.arange(len(vectors))
    while len(active):
        x = vectors[active]
        down, up = x - values[below[active], dims], values[above[active], dims] - x
        go_down = down <= up
        reached = order[np.where(go_down, below[active], above[active]) - 1, dims]
        new = np.zeros((len(active), k), bool)
        np.put_along_axis(new, reached, True, axis=1)
        new &= ~met[active]
        met[active] |= new
        row, centroid = np.nonzero(new)
        distance = ((x[row] - centroids[centroid]) ** 2).sum(axis=1)
        nearest = np.lexsort((centroid, distance, row))
        first = nearest[np.flatnonzero(np.diff(row[nearest], prepend=-1))]
        at, d, c = active[row[first]], distance[first], centroid[first]
        better = (d < best[at]) | ((d == best[at]) & (c < number[at]))
        best[at[better]], number[at[better]] = d[better], c[better]
        below[active] -= go_down
        above[active] += ~go_down
        frontier = (np.minimum(down, up) ** 2).sum(axis=1)
        active = active[(frontier <= best[active]) & ~met[active].all(axis=1)]
    return number, best


def cluster_totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, np.ndarray]:
    """For each centroid with vectors: their number, the sum of their distances and their sum."""
    dim = centroids.shape[1]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), dim + 2), np.int64)
        for batch in batches:
            x = int_matrix(batch["x"], dim)
            number, distance = nearest_centroid(x, centroids)
            np.add.at(sums, number, np.column_stack([np.ones(len(x), np.int64), distance, x]))
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         names=["key", "values"])

    return add_up(vectors.select("x").mapInArrow(total, "key int, values array<long>"))


def fit_centroids(vectors: DataFrame, start: np.ndarray, rounds: int, vector_col: str = "x") -> np.ndarray:
    """Move the centroids ``start`` to the rounded-down mean of their vectors, ``rounds`` times.

    ``vector_col`` holds whole-number arrays as long as the centroids, none null. A centroid
    without vectors stays where it is. Copies of a vector each count. Tasks send one sum for
    each centroid, so neither a large cluster nor many copies land in one task.
    """
    ship_code(vectors.sparkSession)
    rows, centroids = persist(vectors.select(F.col(vector_col).alias("x"))), start.copy()
    for _ in range(rounds):
        for number, (count, _, *sums) in cluster_totals(rows, centroids).items():
            centroids[number] = np.array(sums) // count
    rows.unpersist()
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` for every row of ``vectors``. Other columns aren't read."""
    ship_code(vectors.sparkSession)
    dim = centroids.shape[1]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest_centroid(int_matrix(batch["x"], dim), centroids)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(number, pa.int32()), pa.array(distance, pa.int64())],
                                             names=["id", "cluster", "distance"])

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x"))
    return rows.mapInArrow(find, StructType([rows.schema["id"], StructField("cluster", IntegerType()),
                                             StructField("distance", LongType())]))
