"""Exact top-k search by inner product, by distributed histogram selection.

Every query is scored against every candidate, block by block. Histograms of the scores,
summed over all blocks, show in which range a query's k-th best score lies. The range is
refined until it is one whole number. Only candidates that reach it are then returned,
ranked by score and, among equal scores, by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpoint, ship_code
from .vectors import block_count, matrix, spread, usable

BLOCK_BYTES = 16 << 20
TILE_SCORES = 1 << 20
BINS = 1024
_EXACT = float(1 << 53)


def _scores(queries: pa.Table, candidates: pa.Table, dim: int) -> np.ndarray:
    """Inner products as whole numbers; a query's own row gets the smallest score there is."""
    q, c = matrix(queries["v"], dim), matrix(candidates["v"], dim)
    if np.abs(q).max(initial=0) * np.abs(c).max(initial=0) * dim < _EXACT:
        scores = (q @ c.T).astype(np.int64)
    else:  # doubles would round
        scores = q.astype(np.int64) @ c.astype(np.int64).T
    own = queries["id"].to_numpy()[:, None] == candidates["id"].to_numpy()[None, :]
    scores[own] = np.iinfo(np.int64).min
    return scores


def _histogram(key: tuple, queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """How many scores of a block fall into each bin of each query's range, from the top down to its k-th."""
    n = len(queries)
    scores = _scores(queries, candidates, key[0].as_py())
    low, width = queries["low"].to_numpy()[:, None], queries["width"].to_numpy()[:, None]
    inside = scores >= low
    bins = np.minimum((scores - np.where(inside, low, scores)) // width, BINS)  # the last: above the range
    flat = (np.arange(n)[:, None] * (BINS + 1) + bins)[inside]
    counts = np.bincount(flat, minlength=n * (BINS + 1)).reshape(n, BINS + 1)
    from_top = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    row, column = np.nonzero((counts > 0) & (from_top - counts < k))
    return pa.table({"id": queries["id"].take(pa.array(row)), "bin": pa.array(column.astype(np.int32)),
                     "n": pa.array(counts[row, column])})


def _reaching(key: tuple, queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Candidates of a block above a query's k-th score, and the k smallest ids of those equal to it."""
    n = len(queries)
    scores = _scores(queries, candidates, key[0].as_py())
    order = np.argsort(candidates["id"].to_numpy(), kind="stable")
    scores, ids = scores[:, order], candidates["id"].to_numpy()[order]
    low = queries["low"].to_numpy()[:, None]
    equal = scores == low
    row, column = np.nonzero((scores > low) | (equal & (np.cumsum(equal, axis=1) <= k)))
    return pa.table({"query_id": queries["id"].take(pa.array(row)), "candidate_id": pa.array(ids[column]),
                     "score": pa.array(scores[row, column])})


def _in_tiles(step, key: tuple, queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Apply ``step`` to a few queries of a block at a time, so that only about ``TILE_SCORES`` scores are held."""
    rows = max(1, TILE_SCORES // max(1, len(candidates)))
    return pa.concat_tables(step(key, queries.slice(begin, rows), candidates, k) for begin in range(0, max(1, len(queries)), rows))


def exact_top_k(vectors: DataFrame, is_query, k: int, scale: float = 1.0, id_col: str = "vec_id",
                vector_col: str = "embedding", block_rows: int | None = None) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, all if there are fewer.

    Each component ``x`` counts as ``floor(scale * x)``. ``is_query`` selects the queries
    among the rows of ``vectors``; every other row is a candidate, and so are the other
    queries. Vectors that are null, empty or have null or non-finite components take no
    part, and vectors are compared with those of their length. Ids must be whole numbers;
    a repeated id is a candidate each time. Blocks hold ``block_rows`` vectors, by default as
    many as fit ``BLOCK_BYTES``.

    Returns ``query_id``, ``rank`` (from 1), ``candidate_id`` and ``score``. Scores must fit
    a 64-bit integer.
    """
    ship_code(vectors.sparkSession)
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    candidates = checkpoint(vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"), whole.alias("v"), F.size(vector_col).alias("dim")))
    queries = candidates.where("is_query").select("id", "v", "dim").dropDuplicates(["id"])
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    n, n_queries, longest, dim = candidates.agg(F.count("*"), F.count_if("is_query"), F.max(norm), F.max("dim")).first()
    block_rows = block_rows or max(1, BLOCK_BYTES // (8 * (dim or 1)))
    n_blocks, n_query_blocks = block_count(n, block_rows), block_count(n_queries, block_rows)
    bound = int(min((longest or 0.0) ** 2 + 1, float(1 << 61)))  # no inner product is larger
    dealt = spread(candidates.select("id", "v", "dim"), "block", n_blocks, "query_block", n_query_blocks)
    blocks = dealt.groupBy("dim", "query_block", "block")

    def against_all(ranged: DataFrame, step, schema: str) -> DataFrame:
        asked = spread(ranged, "query_block", n_query_blocks, "block", n_blocks)
        return (asked.groupBy("dim", "query_block", "block")
                .cogroup(blocks).applyInArrow(lambda key, q, c: _in_tiles(step, key, q, c, k), schema))

    ranged = queries.withColumns({"low": F.lit(-bound), "width": F.lit(2 * bound // BINS + 1)})
    from_top = Window.partitionBy("id").orderBy(F.desc("bin"))
    while True:
        counts = against_all(ranged, _histogram, "id long, bin int, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        found = (counts.withColumn("reached", F.sum("n").over(from_top)).where(F.col("reached") >= k)
                 .groupBy("id").agg(F.max("bin").alias("bin")))
        # a query with fewer than k candidates keeps its lower end, which all of them reach
        ranged = checkpoint(ranged.join(found, "id", "left").select(
            "id", "v", "dim", (F.col("low") + F.coalesce("bin", F.lit(0)) * F.col("width")).alias("low"),
            F.when(F.col("bin").isNull(), 0).otherwise(F.col("width")).alias("range")))
        if (ranged.agg(F.max("range")).first()[0] or 0) <= 1:
            break
        ranged = ranged.select("id", "v", "dim", "low", F.greatest(F.lit(1), F.ceil(F.col("range") / BINS)).alias("width"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "candidate_id")
    return (against_all(ranged, _reaching, "query_id long, candidate_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "candidate_id", "score"))
