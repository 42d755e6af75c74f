"""Shuffling a collection into training shards, in two passes.

The first pass scatters the documents by a seeded hash into buckets that fit in memory.
The second shuffles each bucket (Fisher-Yates) and writes it. Because every bucket is a
uniform sample and is shuffled uniformly, the buckets one after another are a uniform
shuffle of the whole collection, which is then cut into shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..session import ship_code

BUCKET_BYTES = 32 << 20


def shard_starts(n_rows: int, n_shards: int) -> np.ndarray:
    """First position of each shard, so that the shards' row counts are at most one apart."""
    return np.array([n_rows * k // n_shards for k in range(n_shards)], dtype=np.int64)


def shuffle_into_shards(docs: DataFrame, path: str, n_shards: int, id_col: str = "doc_id", text_col: str = "text",
                        seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` in random order as ``n_shards`` folders of Parquet files below ``path``, a new folder.

    Returns what was written: each row as ``document``, its ``shard`` (from 0) and its
    ``slot`` (its place in the shard, from 0 without gaps). The order depends on the seed
    and the rows only. Repeated rows keep their number. Ids should be unique, as rows with
    the same id (or none) share a bucket.

    The driver holds one number for each bucket, 8 bytes for every ``bucket_bytes`` of text.
    """
    ship_code(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_buckets = max(1, math.ceil(size / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(n_buckets)).cast("int")
    counts = np.zeros(n_buckets, dtype=np.int64)
    for row in docs.groupBy(bucket.alias("bucket")).count().toLocalIterator():
        counts[row["bucket"]] = row["count"]
    first_of_bucket = np.cumsum(counts) - counts
    starts = shard_starts(int(counts.sum()), n_shards)

    def place(group: pa.Table) -> pa.Table:
        number = group["bucket"][0].as_py()
        group = group.sort_by([("id", "ascending"), ("content", "ascending")])  # rows arrive in any order
        order = np.arange(len(group))
        np.random.default_rng([seed, number]).shuffle(order)
        position = first_of_bucket[number] + np.arange(len(group))
        shard = np.searchsorted(starts, position, side="right") - 1
        return pa.table({"document": group["document"].take(pa.array(order)), "slot": pa.array(position - starts[shard]),
                         "shard": pa.array(shard, pa.int32())})

    schema = StructType([StructField("document", docs.select(F.struct("*").alias("d")).schema["d"].dataType),
                         StructField("slot", LongType()), StructField("shard", IntegerType())])
    scattered = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"),
                            F.xxhash64(text_col).alias("content"), bucket.alias("bucket"))
    placed = scattered.groupBy("bucket").applyInArrow(place, schema)
    placed.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)
