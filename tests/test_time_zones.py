"""Results don't depend on the machine's or the session's time zone."""

import datetime as dt
import os
import time

import pytest

from ledgerscope.operators import feature_store as fs
from ledgerscope.plans import feature_store, ingest
from ledgerscope.plans.common import Workspace
from ledgerscope.sources.schemas import FEATURE_LOG, FEATURE_REQUESTS
from tests.conftest import scale_folder
from tests.test_feature_store import log_rows

UTC = dt.timezone.utc


@pytest.fixture()
def machine_in_tokyo():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


@pytest.fixture()
def session_in_prague(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_load_of_one_batch_per_run_skips_none(spark, scratch, machine_in_tokyo):
    folder = scale_folder("sf0.001")
    while ingest.load_increment(spark, folder, f"{scratch}/load", max_batches=1):
        pass
    got = ingest.loaded_invoices(spark, f"{scratch}/load")
    want = Workspace(spark, folder).current
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_feature_refreshes_lose_no_row(spark, scratch, machine_in_tokyo):
    folder = scale_folder("sf0.001")
    got = feature_store.feature_incremental(spark, folder, f"{scratch}/features")
    want = fs.latest_per_key(spark.read.schema(FEATURE_LOG).parquet(f"{folder}/feature_log.parquet"))
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_365_days_are_as_long_across_a_clock_change(spark, session_in_prague):
    stored = dt.datetime(2024, 3, 31, 0, 30, tzinfo=UTC)  # before the clocks go forward; a year later they have
    log = log_rows(spark, [("a", stored, stored, 1)])
    day = dt.timedelta(days=365)
    asked = [(1, "a", stored + day), (2, "a", stored + day + dt.timedelta(microseconds=1))]
    got = {r.request_id: r.log_amount for r in fs.point_in_time(spark.createDataFrame(asked, FEATURE_REQUESTS), log).collect()}
    assert got == {1: 1.0, 2: None}
