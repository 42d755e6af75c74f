"""Shared steps of the searches over embedding tables."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or empty, and only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def block_count(rows: int, size: int) -> int:
    return max(1, math.ceil(rows / size))


def spread(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
    """Put each row into one of ``n_own`` blocks by its id, and repeat it for each of the other side's blocks."""
    return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))


def matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = column.combine_chunks().flatten() if column.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


FIXED_LIMIT = float(1 << 27)


def fixed_point(vector: Column, scale: float, dim: int | None = None) -> Column:
    """Every component x as the whole number floor(``scale`` * x); null for vectors that can't be used.

    Those are null, empty, not of length ``dim`` if given, or hold a component that is null, not
    finite or 2^27 steps or more away from zero, whose squared distances a long couldn't hold.
    """
    near = F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < FIXED_LIMIT)
    right_length = F.size(vector) == dim if dim is not None else F.lit(True)
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return F.when(usable(vector) & right_length & F.coalesce(near, F.lit(False)), steps)


def int_matrix(column: pa.Array, dim: int) -> np.ndarray:
    """Whole-number vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dim)


def add_up(parts: DataFrame) -> dict[int, np.ndarray]:
    """Sum of the equally long arrays ``values`` of each ``key``, component by component.

    Tasks send a few partial sums each, which are added key by key, and the driver gets one
    array for each key.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(batch.num_rows, -1)
            for key, row in zip(batch["key"].to_pylist(), values):
                sums[key] = sums[key] + row if key in sums else row
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), batch_type)],
                                         names=["key", "values"])

    batch_type = to_arrow_type(parts.schema["values"].dataType)
    found = parts.repartition("key").mapInArrow(total, parts.schema).toArrow()
    return {key: np.array(values) for key, values in zip(found["key"].to_pylist(), found["values"].to_pylist())}
