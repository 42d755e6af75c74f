"""Incremental loading with resume, reply statuses, backend calls recorded once, CSV and bundles."""

import datetime as dt
import json
import unicodedata

import pytest
from pyspark.sql import functions as F
from ledgerscope.plans import ingest
from ledgerscope.plans.common import Workspace
from ledgerscope.sources.schemas import INVOICES
from ledgerscope.operators.forest import score
from tests.conftest import scale_folder

UTC = dt.timezone.utc


def test_incremental_load_resumes_to_the_full_merge(spark, scratch):
    folder = scale_folder("sf0.001")
    state = f"{scratch}/load"
    done = ingest.load_increment(spark, folder, state, max_batches=3, batches_per_commit=2)
    assert done == 3
    rest = ingest.load_increment(spark, folder, state)
    assert rest > 0 and ingest.load_increment(spark, folder, state) == 0
    got = ingest.loaded_invoices(spark, state).orderBy("invoice_id").collect()
    full = Workspace(spark, folder).current.orderBy("invoice_id").collect()
    assert got == full


def test_a_batch_loaded_again_replaces_its_part(spark, scratch):
    folder = scale_folder("sf0.001")
    ingest.load_increment(spark, folder, scratch, max_batches=4)
    loaded = spark.read.parquet(f"{scratch}/deliveries").count()
    marks = spark.read.parquet(f"{scratch}/marks").orderBy("arrived", "batch_id").collect()
    # as if the run had stopped before the marks of its last two batches
    spark.createDataFrame(marks[:2], ingest.MARKS).write.mode("overwrite").parquet(f"{scratch}/marks")
    assert ingest.load_increment(spark, folder, scratch, max_batches=2) == 2
    assert spark.read.parquet(f"{scratch}/deliveries").count() == loaded


def test_a_rerun_stages_the_same_data_set(spark, scratch):
    folder = scale_folder("sf0.001")
    want = Workspace(spark, folder).invoices
    for _ in range(2):
        assert ingest.ingest_stage(spark, folder, scratch).first()[0] == want.count()
        staged = spark.read.parquet(f"{scratch}/staged")
        assert staged.columns == want.columns and staged.exceptAll(want).count() == 0 and staged.count() == want.count()


def replies(spark, rows):
    return spark.createDataFrame(rows, "reply_id long, invoice_id string, requested_at timestamp, http_status int, body string, latency_ms int")


def test_many_pending_batches_are_written_a_quarter_at_a_time(spark, scratch, monkeypatch):
    moment = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = spark.range(900).select(F.col("id").alias("batch_id"), F.lit(moment).alias("ingested_at"))
    columns = {f.name: F.lit(None).cast(f.dataType) for f in INVOICES if f.name not in rows.columns}
    rows.withColumns(columns).write.parquet(f"{scratch}/invoices.parquet")
    written = []
    monkeypatch.setattr(ingest, "write_parts", lambda rows, path, columns: written.append(rows.count()))
    assert ingest.load_increment(spark, scratch, f"{scratch}/load") == 900
    assert written == [225] * 4
