"""Feature tables: invoice key, UTC event time and the feature columns as doubles."""

from __future__ import annotations

from contextlib import contextmanager
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from .schemas import FEATURE_LOG


def feature_schema(features: Sequence[str] = config.FEATURES, with_created: bool = False) -> T.StructType:
    fields = [T.StructField("invoice_id", T.StringType()), T.StructField("event_timestamp", T.TimestampType())]
    if with_created:
        fields.append(T.StructField("created_at", T.TimestampType()))
    return T.StructType(fields + [T.StructField(f, T.DoubleType()) for f in features])


@contextmanager
def micros_timestamps(spark: SparkSession):
    """Write Parquet timestamps as INT64 microseconds (UTC instants) inside the block."""
    key = "spark.sql.parquet.outputTimestampType"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def to_feature_rows(df: DataFrame, features: Sequence[str] = config.FEATURES, with_created: bool = False) -> DataFrame:
    """Select the feature table columns in their fixed order and types."""
    schema = feature_schema(features, with_created)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_feature_table(df: DataFrame, path: str, features: Sequence[str] = config.FEATURES,
                        mode: str = "append", with_created: bool = False) -> None:
    """Write feature rows as Parquet with microsecond UTC timestamps, columns in fixed order."""
    rows = to_feature_rows(df, features, with_created)
    with micros_timestamps(df.sparkSession):
        rows.write.mode(mode).parquet(path)


def read_feature_table(spark: SparkSession, path: str, schema: T.StructType = FEATURE_LOG) -> DataFrame:
    """Read a stored feature table with its fixed schema (no inference)."""
    return spark.read.schema(schema).parquet(path)
