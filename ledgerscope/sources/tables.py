"""A folder of Parquet tables, one ``<name>.parquet`` per table, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of files; new files become new micro-batches.

    The table may be a single file or a folder of part files. A single file is
    matched through a one-character glob so the file source treats its parent
    folder as the base path.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
