"""Supplier files, the explained export, and the jobs that watch approvers, vendors and models."""

import csv
import datetime as dt
import math
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.operators.delivery_files import parse_deliveries, split_fields
from ledgerscope.operators.feature_store import stored_features_known_at
from ledgerscope.plans import deliveries, monitoring, scoring
from ledgerscope.sources.schemas import FEATURE_REQUESTS, INVOICES
from tests.conftest import scale_folder
from tests.test_feature_store import log_rows

UTC = dt.timezone.utc
HEADER = "approver,invoice_id,vendor,note,amount_czk,issued_on,due_on"


def test_fields_split_as_a_csv_reader_splits_them(spark):
    lines = ["a,b,c", ",,", "", '"x, y","say ""no""",z', 'Firm "A" Ltd,b', '"",b', "a, b ,", '"' + "long, " * 5000 + '",b']
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "n int, line string")
    got = [r["f"] for r in df.select("n", split_fields(F.col("line")).alias("f")).orderBy("n").collect()]
    assert got == [next(csv.reader([s]), [""]) or [""] for s in lines]
    bad = spark.createDataFrame([('a,"b,c',), ('"a"b,c',)], "line string")
    assert [r["f"] for r in bad.select(split_fields(F.col("line")).alias("f")).collect()] == [None, None]


def test_damaged_lines_get_their_first_reason(spark):
    # made-up supplier lines, damaged on purpose
    lines = [(1, 1, HEADER), (1, 2, 'u,I1,"Firm, a.s.", spare ,-12.50,2026-07-01,'), (1, 3, "u,I2,Firm,x,1,2026-07-01"),
             (1, 4, 'u,I3,"Firm,x,1,2026-07-01,'), (1, 5, "u,I4,,x,1 000,2026-07-01,"), (1, 6, "u,I5,Firm,x,1e3,2026-07-01,"),
             (1, 7, "u,I6,Firm,x,,2026-02-30,"), (1, 8, "u,I7,Firm,x,,2026-07-01,1.8.2026"), (1, 9, ""), (1, 10, " ,I8, ,x,,2026-07-01,"),
             (2, 2, "u,I9,Firm,x,1,2026-07-01,"), (3, 1, HEADER)]
    got = parse_deliveries(spark.createDataFrame(lines, "file_id long, line_no int, line string")).collect()
    reasons = {r["bad_line"] or r["invoice_id"]: r["reason"] for r in got}
    whole = {n: s for f, n, s in lines if f == 1}
    assert reasons == {"I1": None, "I8": None, whole[3]: "fields", whole[4]: "fields", whole[5]: "missing", whole[6]: "amount",
                       whole[7]: "date", whole[8]: "date", lines[10][2]: "fields"}
    (first,) = (r for r in got if r["invoice_id"] == "I1")
    assert (first["vendor"], first["amount_czk"], first["issued_on"], first["due_on"], first["category"], first["batch_id"]) == (
        "Firm, a.s.", -12.5, dt.date(2026, 7, 1), None, None, 1)


def test_a_drop_of_files_becomes_batches_a_quarantine_and_a_report(spark, scratch):
    folder = scale_folder("sf0.001")
    got = deliveries.supplier_csv_load(spark, folder, scratch)
    loaded, report = spark.read.parquet(f"{scratch}/deliveries"), spark.read.parquet(f"{scratch}/report")
    assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in INVOICES]
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.where("reason is null or bad_line is null").count() == 0 and got.count() == loaded.count() + bad.count()
    lines = spark.read.parquet(f"{folder}/csv_lines.parquet").where("line_no > 1 and line != ''").count()
    totals = report.agg(F.sum("lines_read"), F.sum("lines_loaded"), F.sum("lines_quarantined")).first()
    assert tuple(totals) == (lines, loaded.count(), bad.count())


def test_approver_load_covers_the_whole_queue(spark):
    folder = scale_folder("sf0.001")
    queue = scoring.review_queue(spark, folder).collect()
    ranks = defaultdict(list)
    for r in queue:
        ranks[r["approver"], r["issued_on"].replace(day=1)].append(r["rank"])
    got = {(r["approver"], r["month"]): r for r in monitoring.approver_review_load(spark, folder).collect()}
    assert got.keys() == ranks.keys() and sum(r["n_invoices"] for r in got.values()) == len(queue)
    for key, own in ranks.items():
        r = got[key]
        assert r["rank_best"] == min(own) and r["n_flagged"] == round(r["flagged_share"] * len(own))
        assert (r["rank_p10"], r["rank_median"], r["rank_p90"]) == pytest.approx(tuple(np.quantile(own, [0.1, 0.5, 0.9])))


def test_as_many_invoices_enter_the_export_as_leave(spark):
    folder = scale_folder("sf0.001")
    diff = monitoring.model_rollout_diff(spark, folder).collect()
    new = {r["invoice_id"]: r["rank"] for r in scoring.review_queue(spark, folder).collect()}
    assert {r["invoice_id"]: r["new_rank"] for r in diff} == new
    changes = [r["queue_change"] for r in diff]
    assert changes.count("enters") == changes.count("leaves")
    assert all(r["rank_change"] == r["old_rank"] - r["new_rank"] for r in diff)


def test_later_knowledge_never_changes_an_answer(spark):
    t = dt.datetime(2025, 6, 1, tzinfo=UTC)
    hour, year = dt.timedelta(hours=1), dt.timedelta(days=365)
    log = log_rows(spark, [("a", t, t, 1), ("a", t - hour, t + 2 * hour, 2), ("a", t + hour, t + 9 * hour, 3), ("b", t, t, 4), ("b", t, t, 5),
                           ("b", t, t, math.nan), ("c", t - year, t - year, 6), ("c", t - year - hour, t - year, 7)])
    asked = [(1, "a", t), (2, "a", t + 3 * hour), (3, "a", t + 9 * hour), (4, "b", t), (5, "c", t), (6, "c", t + hour), (7, "zz", t)]
    got = {r["request_id"]: r["log_amount"] for r in stored_features_known_at(spark.createDataFrame(asked, FEATURE_REQUESTS), log).collect()}
    assert math.isnan(got.pop(4)) and got == {1: 1.0, 2: 1.0, 3: 3.0, 5: 6.0, 6: None, 7: None}


def test_an_audit_names_the_model_in_force(spark):
    folder = scale_folder("sf0.001")
    got = monitoring.decision_audit(spark, folder).collect()
    assert len(got) == spark.read.parquet(f"{folder}/feature_requests.parquet").count()
    models = [(r["created_at"], r["model_version"]) for r in spark.read.parquet(f"{folder}/model_versions.parquet").collect()]
    for r in got:
        known = [m for m in models if m[0] <= r["request_ts"]]
        assert r["model_version"] == (max(known)[1] if known else None)
        answered = known and r["event_timestamp"] is not None
        assert (r["anomaly_score"] is not None) == bool(answered)
        assert r["is_flagged"] == (int(r["anomaly_score"] > 0) if answered else None)


@pytest.mark.parametrize("most_invoices", [200_000, 20, 0])
def test_medians_of_twelve_months_for_vendors_of_any_size(spark, scratch, most_invoices):
    rows = [(f"I{i}", "big" if i % 4 else "small", dt.date(2024 + i % 24 // 12, 1 + i % 12, 1 + i % 28), float(i * 37 % 101)) for i in range(60)]
    own = spark.createDataFrame(rows, "invoice_id string, vendor string, issued_on date, amount_czk double")
    own.withColumns({f.name: F.lit(None).cast(f.dataType) for f in INVOICES if f.name not in own.columns}).write.parquet(f"{scratch}/invoices.parquet")
    amounts = defaultdict(list)
    for _, vendor, day, amount in rows:
        amounts[vendor, day.year * 12 + day.month].append(amount)
    got = monitoring.vendor_amount_drift(spark, scratch, most_invoices=most_invoices).collect()
    assert len(got) == len(amounts)
    for r in got:
        at = r["month"].year * 12 + r["month"].month
        before = [x for m in range(at - 12, at) for x in amounts.get((r["vendor_key"], m), [])]
        assert (r["n"], r["amount_median"]) == (len(amounts[r["vendor_key"], at]), median(amounts[r["vendor_key"], at]))
        assert (r["trailing_n"], r["trailing_median"]) == (len(before), median(before) if before else None)
