"""Feature table jobs: publish, read back, snapshot, serve, compare, as-of join, refresh."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..functions.flags import midnight_utc
from ..operators import feature_store as fs
from ..operators.features import add_features
from ..session import new_work_dir
from ..sources.feature_table import read_feature_table, write_feature_table
from ..sources.model_store import utc_stamp
from ..sources.parts import read_parts, write_parts
from ..sources.schemas import FEATURE_LOG
from ..sources.tables import read_table, table_path
from .common import Workspace

DEFAULT_MARK = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)
MARKS = T.StructType([T.StructField("created_at", T.LongType()), T.StructField("rows", T.LongType())])


def feature_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored feature table, every row, with its fixed schema."""
    return read_feature_table(spark, table_path(folder, "feature_log"), FEATURE_LOG)


def current_features(ws: Workspace) -> DataFrame:
    """Nine features of every current invoice with training lookups, keyed by invoice and UTC midnight."""
    feats = add_features(ws.current, ws.lookups, ws.holidays, config.FEATURES)
    return feats.withColumn("event_timestamp", midnight_utc("issued_on")).select(
        "invoice_id", "event_timestamp", *config.FEATURES
    )


def feature_table_sink(spark: SparkSession, folder: str, out_dir: str | None = None,
                       bundle_path: str | None = None) -> DataFrame:
    """Write the features of every current invoice as a feature table and return what was written.

    Lookups are fitted on the training rows, or taken from the model bundle at
    ``bundle_path`` when given (the lookups a stored model was trained with).
    """
    out_dir = out_dir or new_work_dir(spark, "feature_table_sink")
    path = f"{out_dir}/features"
    ws = Workspace(spark, folder)
    if bundle_path is not None:
        from ..sources.model_store import load_bundle

        _, stored = load_bundle(spark, bundle_path)
        if stored is None:
            raise ValueError(f"the bundle at {bundle_path} holds no lookups")
        ws.__dict__["lookups"] = stored
    write_feature_table(current_features(ws), path, mode="errorifexists")
    return spark.read.parquet(path).select("invoice_id", "event_timestamp", *config.FEATURES)


def materialize(spark: SparkSession, log: DataFrame, snapshot_root: str) -> DataFrame:
    """Write the latest feature version of each invoice as a new snapshot folder below ``snapshot_root``."""
    path = f"{snapshot_root}/{utc_stamp()}-{uuid.uuid4().hex[:8]}"
    fs.latest_per_key(log.select(*fs.LOG_COLUMNS)).write.mode("errorifexists").parquet(path)
    return read_feature_table(spark, path)


def feature_snapshot(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Materialise the feature log into a new keyed snapshot (latest version per invoice)."""
    out_dir = out_dir or new_work_dir(spark, "feature_snapshot")
    return materialize(spark, read_table(spark, folder, "feature_log"), f"{out_dir}/snapshots")


def feature_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot features of each requested invoice in serving types; unknown keys give nulls."""
    requests = read_table(spark, folder, "feature_requests")
    wanted = read_table(spark, folder, "feature_log").join(requests.select("invoice_id").distinct(), "invoice_id", "left_semi")
    return fs.lookup(requests, fs.latest_per_key(wanted))


def feature_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Stored snapshot against recomputed features for three features, rounded to 4 decimals."""
    ws = Workspace(spark, folder)
    snap = fs.latest_per_key(ws.table("feature_log"))
    return fs.parity(snap, current_features(ws))


def point_in_time_join(spark: SparkSession, folder: str, ttl_days: int = config.FEATURE_TTL_DAYS) -> DataFrame:
    """For each request, the latest feature version at or before it within the time-to-live."""
    return fs.point_in_time(read_table(spark, folder, "feature_requests"), read_table(spark, folder, "feature_log"), ttl_days)


def refreshed_snapshot(spark: SparkSession, state_dir: str) -> DataFrame:
    """The snapshot that refreshes keep below ``state_dir``: the latest version of each invoice in all parts."""
    return fs.latest_per_key(read_parts(spark, f"{state_dir}/features", FEATURE_LOG))


def refresh_snapshot(spark: SparkSession, log: DataFrame, state_dir: str,
                     first_mark: _dt.datetime = DEFAULT_MARK) -> int:
    """Merge only log rows created after the stored high-water mark; return how many were read.

    The first run (no mark stored) takes the rows created at or before ``first_mark``. Every
    run writes the latest versions among its rows as a part of their own, named by the mark it
    started from, so a run that was stopped replaces its part. Then it stores the new mark, the
    greatest created_at read. A run without new rows writes nothing.
    """
    first = round(first_mark.timestamp() * 1e6)  # marks are microseconds since 1970 UTC, whatever the time zones
    mark = read_parts(spark, f"{state_dir}/marks", MARKS).agg(F.max("created_at")).first()[0]
    if mark is None:
        rows = log.filter(F.col("created_at") <= F.timestamp_micros(F.lit(first)))
    else:
        rows = log.filter(F.col("created_at") > F.timestamp_micros(F.lit(mark)))
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.unix_micros(F.max("created_at")).alias("hi")).first()
    upto = first if stats["hi"] is None else stats["hi"]
    if stats["n"]:
        rows = rows.filter(F.col("created_at") <= F.timestamp_micros(F.lit(upto)))
        part = fs.latest_per_key(rows.select(*fs.LOG_COLUMNS)).withColumn("after", F.lit(mark or 0))
        write_parts(part, f"{state_dir}/features", ["after"])
    if stats["n"] or mark is None:
        spark.createDataFrame([(upto, stats["n"])], MARKS).coalesce(1).write.mode("append").parquet(f"{state_dir}/marks")
    return stats["n"]


def feature_incremental(spark: SparkSession, folder: str, state_dir: str | None = None,
                        first_mark: _dt.datetime = DEFAULT_MARK) -> DataFrame:
    """Build the snapshot up to the mark, then refresh it from rows created after the mark."""
    state_dir = state_dir or new_work_dir(spark, "feature_incremental")
    log = read_table(spark, folder, "feature_log")
    refresh_snapshot(spark, log, state_dir, first_mark)
    refresh_snapshot(spark, log, state_dir, first_mark)
    return refreshed_snapshot(spark, state_dir)
