"""Names that differ by a typing error or two, found by an equality join.

Two names at most ``max_edits`` edits apart become equal once up to so many characters are
left out of each. So every name is indexed by all its forms with some characters left
out, as hashes. Names that share a form are compared exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_code

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)


def shortened_forms(name: str, max_edits: int) -> np.ndarray:
    """Hashes of a name with none to ``max_edits`` of its characters left out.

    The hash is a polynomial of the characters. A character after k gaps counts as if it
    stood k places earlier, so each form is put together from sums over stretches of the name.
    """
    codes = np.frombuffer(name.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    n = len(codes)
    powers = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, _BASE, np.uint64))), dtype=np.uint64)
    before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers[:n], dtype=np.uint64)))
    found = [before[n:]]
    for k in range(1, min(max_edits, n) + 1):
        gaps = _combinations(n, k)
        total, start = np.zeros(len(gaps), np.uint64), np.zeros(len(gaps), np.int64)
        for i in range(k):
            total += (before[gaps[:, i]] - before[start]) * np.uint64(pow(_INVERSE, i, 1 << 64))
            start = gaps[:, i] + 1
        found.append(total + (before[n] - before[start]) * np.uint64(pow(_INVERSE, k, 1 << 64)))
    return np.unique(np.concatenate(found)).view(np.int64)


def _combinations(n: int, k: int) -> np.ndarray:
    if k == 1:
        return np.arange(n)[:, None]
    if k == 2:
        return np.stack(np.triu_indices(n, 1), axis=1)
    return np.array(list(itertools.combinations(range(n), k)), np.int64).reshape(-1, k)


def similar_names(names: DataFrame, max_edits: int = 2) -> DataFrame:
    """``a``, ``b`` and ``edits`` of every two different names at most ``max_edits`` edits apart, ``a`` before ``b``.

    ``names`` has one column of strings; repeats and nulls don't matter. An edit inserts, deletes
    or replaces one character. A name of n characters has about n^max_edits / max_edits! forms.
    """
    ship_code(names.sparkSession)
    column = names.columns[0]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"]:
                forms = shortened_forms(name.as_py(), max_edits)
                yield pa.RecordBatch.from_arrays([pa.array(forms), pa.repeat(name, len(forms))], names=["form", "name"])

    # few bytes of names make many forms, so they are dealt to all tasks whatever their size
    tasks = 4 * names.sparkSession.sparkContext.defaultParallelism
    distinct = names.select(F.col(column).alias("name")).where("name is not null").distinct().repartition(tasks, "name")
    forms = distinct.mapInArrow(index, "form long, name string")
    # the forms take hundreds of times as much room as the names, by which Spark would choose to broadcast them
    others = forms.withColumnRenamed("name", "b").hint("merge")
    pairs = forms.withColumnRenamed("name", "a").join(others, "form").where("a < b")
    edits = F.levenshtein("a", "b", max_edits)
    return pairs.select("a", "b").distinct().withColumn("edits", edits).where("edits >= 0")
