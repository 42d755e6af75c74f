"""Snapshots, point-in-time joins with a time-to-live, incremental and streamed materialisation."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerscope import config
from ledgerscope.operators import feature_store as fs
from ledgerscope.plans import feature_store as jobs
from ledgerscope.sources.schemas import FEATURE_LOG, FEATURE_REQUESTS
from tests.conftest import scale_folder
from tests.frames import assert_same_rows, spark_table

UTC = dt.timezone.utc


def log_rows(spark, rows):
    full = []
    for key, ev, cr, val in rows:
        full.append((key, ev, cr) + tuple(float(val) if val is not None else None for _ in config.FEATURES))
    return spark.createDataFrame(full, FEATURE_LOG)


def test_point_in_time_ttl_boundaries(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    log = log_rows(spark, [("a", t0, t0, 1), ("b", t0, t0, 2), ("c", t0 + dt.timedelta(days=30), t0, 3),
                           ("d", t0, t0, 4), ("d", t0, t0 + dt.timedelta(hours=1), 5)])
    reqs = spark.createDataFrame([
        (1, "a", t0 + dt.timedelta(days=365)),
        (2, "b", t0 + dt.timedelta(days=366)),
        (3, "c", t0),
        (4, "d", t0),
        (5, "zz", t0),
    ], FEATURE_REQUESTS)
    got = {r.request_id: r for r in fs.point_in_time(reqs, log).collect()}
    assert got[1].log_amount == 1.0
    assert got[2].log_amount is None and got[2].event_timestamp is None
    assert got[3].log_amount is None
    assert got[4].log_amount == 5.0
    assert got[5].log_amount is None


def test_requests_of_one_invoice_spread_over_many_tasks(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    log = log_rows(spark, [("hot", t0 + dt.timedelta(days=3 * i, hours=5), t0, i) for i in range(100)])
    reqs = spark.range(30_000).select(F.col("id").alias("request_id"), F.lit("hot").alias("invoice_id"),
                                      F.timestamp_seconds(F.lit(int(t0.timestamp())) + F.col("id") * 864).alias("request_ts"))
    partitions = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(partitions, "false")
    try:
        got = fs.point_in_time(reqs, log).withColumn("task", F.spark_partition_id())
        share = got.groupBy("task").count().agg(F.max("count")).first()[0] / 30_000
        assert share < 0.3  # of 8 tasks
    finally:
        spark.conf.unset(partitions)
    for r in got.where("request_id % 997 = 0").collect():
        age = r["request_id"] * 864 / 86400 - 5 / 24
        assert r["log_amount"] == (min(99, age // 3) if age >= 0 else None)


def test_snapshot_keeps_newest_event_and_is_idempotent(spark, scratch):
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    later = t0 + dt.timedelta(days=10)
    log = log_rows(spark, [("a", later, t0, 1), ("a", t0, later, 2), ("a", later, t0, 1), ("b", t0, t0, None)])
    root = f"{scratch}/snap"
    first = jobs.materialize(spark, log, root).orderBy("invoice_id").collect()
    again = jobs.materialize(spark, log, root).orderBy("invoice_id").collect()
    assert first == again and len(first) == 2 and first[0].log_amount == 1.0
    assert len(os.listdir(root)) == 2  # a new folder each time


def test_incremental_refresh_equals_full_snapshot(spark, scratch):
    folder = scale_folder("sf0.001")
    inc = jobs.feature_incremental(spark, folder, f"{scratch}/inc")
    full = fs.latest_per_key(spark.read.schema(FEATURE_LOG).parquet(f"{folder}/feature_log.parquet"))
    assert_same_rows(spark_table(inc), spark_table(full), key=["invoice_id"])
    log = spark.read.schema(FEATURE_LOG).parquet(f"{folder}/feature_log.parquet")
    assert jobs.refresh_snapshot(spark, log, f"{scratch}/inc") == 0


def test_a_refresh_stopped_before_its_mark_is_replaced(spark, scratch):
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    log = log_rows(spark, [("a", t0, t0, 1), ("b", t0, t0 + dt.timedelta(days=400), 2)])
    assert jobs.refresh_snapshot(spark, log, scratch) == 1
    marks = f"{scratch}/marks"
    kept = spark.read.parquet(marks).collect()
    assert jobs.refresh_snapshot(spark, log, scratch) == 1
    # as if the second run had stopped between its part and its mark
    spark.createDataFrame(kept, jobs.MARKS).write.mode("overwrite").parquet(marks)
    assert jobs.refresh_snapshot(spark, log, scratch) == 1
    assert spark.read.parquet(f"{scratch}/features").count() == 2
    assert jobs.refreshed_snapshot(spark, scratch).count() == 2


def epochs(spark, state):
    return spark.read.parquet(f"{state}/features").select("stream", "epoch").distinct().count()


def test_stream_scoring_equals_batch_scoring(spark, scratch):
    from ledgerscope.plans.common import Workspace
    from ledgerscope.plans.scoring import scored_batch
    from ledgerscope.sources.schemas import INVOICES
    from ledgerscope.streaming.scoring_stream import invoice_stream_scoring

    folder = scale_folder("sf0.001")
    src = f"{scratch}/inv"
    inv = spark.read.schema(INVOICES).parquet(f"{folder}/invoices.parquet")
    ids = [r.batch_id for r in inv.select("batch_id").distinct().orderBy("batch_id").collect()]
    for b in ids:  # one file per delivered batch, in delivery order
        inv.filter(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(f"{src}/invoices.parquet")
    for name in ("holidays", "model_versions", "forest_nodes"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    got = invoice_stream_scoring(spark, src, f"{scratch}/state", max_files=2)
    expect = scored_batch(Workspace(spark, folder)).select("invoice_id", "anomaly_score", "is_flagged", "reason")
    assert_same_rows(spark_table(got), spark_table(expect), key=["invoice_id"], rel=1e-12, abs_=1e-12)
