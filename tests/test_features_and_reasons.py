"""Scalar features, fitted lookups and reason codes on small hand-built rows."""

import datetime as dt
import math
import unicodedata

from pyspark.sql import functions as F

from ledgerscope.functions import flags
from ledgerscope.functions.keys import vendor_key
from ledgerscope.functions.reasons import split_reasons
from ledgerscope.operators.current import add_keys, current_invoices
from ledgerscope.operators.features import add_features
from ledgerscope.operators.lookups import Lookups
from ledgerscope.operators.review import add_reasons
from ledgerscope.sources.schemas import INVOICES


def invoice_rows(spark, rows):
    """Invoice rows from dicts; unspecified columns get plain defaults."""
    base = dict(invoice_id=None, vendor="Acme s.r.o.", category="office", amount_czk=1000.0,
                issued_on=dt.date(2025, 3, 4), due_on=dt.date(2025, 3, 20), po_number="PO-00001", cost_center="CC-100",
                approver="user1", is_anomaly=0, anomaly_type=None, batch_id=1,
                ingested_at=dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc))
    data = []
    for i, r in enumerate(rows):
        d = dict(base, invoice_id=f"INV-{i:010d}")
        d.update(r)
        data.append(tuple(d[f.name] for f in INVOICES.fields))
    return spark.createDataFrame(data, INVOICES)


def test_weekend_po_round_sum_log(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 3), None, 0.0), (dt.date(2025, 1, 4), "", 9999.999), (dt.date(2025, 1, 5), " ", 10000.0),
         (dt.date(2025, 1, 6), "PO-1", 10000.004), (dt.date(2025, 1, 6), "po-2", 15000.0),
         (dt.date(2025, 1, 6), "PO-3", -10000.0), (dt.date(2025, 1, 6), "PO-4", None)],
        "d date, po string, a double",
    )
    out = df.select(
        flags.is_weekend("d").alias("w"), flags.missing_po("po").alias("m"), flags.round_sum("a").alias("r"),
        flags.round_sum("a", rounded=False).alias("ru"), flags.log_amount("a").alias("l"),
    ).collect()
    assert [r.w for r in out] == [0, 1, 1, 0, 0, 0, 0]
    assert [r.m for r in out][:4] == [1, 1, 0, 0]
    assert [r.r for r in out] == [0, 0, 1, 1, 0, 0, 0]
    assert [r.ru for r in out] == [0, 0, 1, 0, 0, 0, 0]
    assert out[0].l == 0.0 and out[5].l is None and out[6].l is None


def test_vendor_key_matches_spelling_variants(spark):
    name = "Žittur Doprava v.o.s."
    variants = [name, unicodedata.normalize("NFD", name), "  " + name.upper() + " ", name.lower()]
    keys = {r.k for r in spark.createDataFrame([(v,) for v in variants], "v string").select(vendor_key("v").alias("k")).collect()}
    assert keys == {unicodedata.normalize("NFC", name).lower()}


def test_current_keeps_latest_version_and_collapses_repeats(spark):
    t1 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    rows = invoice_rows(spark, [
        dict(amount_czk=10.0, batch_id=1, ingested_at=t1),
        dict(amount_czk=10.0, batch_id=1, ingested_at=t1),
    ])
    rows = rows.withColumn("invoice_id", F.lit("INV-0000000001"))
    correction = rows.limit(1).withColumn("amount_czk", F.lit(12.0)).withColumn("batch_id", F.lit(2)).withColumn(
        "ingested_at", F.lit(t2))
    cur = current_invoices(rows.unionByName(correction)).collect()
    assert len(cur) == 1 and cur[0].amount_czk == 12.0 and cur[0].batch_id == 2
    again = current_invoices(rows.unionByName(correction).unionByName(correction)).collect()
    assert again == cur


def lookups_for(spark, train_rows):
    train = add_keys(invoice_rows(spark, train_rows))
    return train, Lookups.fit(train)


def test_zscore_unseen_and_constant_categories(spark):
    train, lk = lookups_for(spark, [
        dict(category="a", amount_czk=10.0), dict(category="a", amount_czk=20.0), dict(category="a", amount_czk=30.0),
        dict(category="one", amount_czk=5.0), dict(category="flat", amount_czk=7.0), dict(category="flat", amount_czk=7.0),
    ])
    stats = {r.category: (r.mean, r.std) for r in lk.category_stats.collect()}
    assert stats["a"] == (20.0, 10.0) and stats["one"] == (5.0, 1.0) and stats["flat"] == (7.0, 0.0)
    batch = add_keys(invoice_rows(spark, [
        dict(category="A ", amount_czk=10.0), dict(category="a", amount_czk=30.0), dict(category="flat", amount_czk=9.0),
        dict(category="unseen", amount_czk=1.0), dict(category=None, amount_czk=1.0), dict(vendor="Nobody", amount_czk=1.0),
    ]))
    out = add_features(batch, lk, None, ["amount_zscore_in_category", "category_idx", "vendor_frequency"]).orderBy(
        "invoice_id").collect()
    assert [r.amount_zscore_in_category for r in out[:3]] == [-1.0, 1.0, 2.0]
    assert out[3].amount_zscore_in_category is None and out[4].amount_zscore_in_category is None
    assert out[3].category_idx == -1.0 and out[4].category_idx == -1.0
    idx = {r.category: r.idx for r in lk.category_index.collect()}
    assert idx == {"a": 0, "flat": 1, "one": 2}
    assert out[0].vendor_frequency == 6.0 and out[5].vendor_frequency == 0.0


def reasons_for(spark, rows, train_rows):
    _, lk = lookups_for(spark, train_rows)
    batch = add_keys(invoice_rows(spark, rows))
    hol = spark.createDataFrame([(dt.date(2025, 12, 24), "x", "CZ")], "day date, name string, country string")
    feats = add_features(batch, lk, hol)
    return [r.reason for r in add_reasons(feats).orderBy("invoice_id").collect()]


def test_reason_codes_boundaries(spark):
    train = [dict(amount_czk=100000.0)] * 3 + [dict(amount_czk=100000.01)] * 3
    wed = dt.date(2025, 3, 5)
    rows = [
        dict(po_number=None, amount_czk=100000.0, issued_on=wed),
        dict(po_number=None, amount_czk=100000.01, issued_on=wed),
        dict(category="misc", amount_czk=5000.0, issued_on=dt.date(2025, 3, 8)),
        dict(category="misc", amount_czk=5000.0, issued_on=dt.date(2025, 12, 24)),
        dict(vendor="New One", amount_czk=200000.0, issued_on=wed),
    ]
    got = reasons_for(spark, rows, train)
    assert got[0] == "round_amount"
    assert got[1] == "high_amount_no_po"
    assert got[2] == "non_business_day"
    assert got[3] == "non_business_day"
    assert got[4].split("; ")[-1] == "new_vendor_high_amount" and got[4].startswith("round_amount")


def test_zscore_exactly_three_falls_back(spark):
    # category with mean 0 and std 1 (amounts -1, 0, 1): amount 3 gives z exactly 3
    train = [dict(category="z", amount_czk=a) for a in (-1.0, 0.0, 1.0)]
    got = reasons_for(spark, [dict(category="z", amount_czk=3.0), dict(category="z", amount_czk=3.5)], train)
    assert got == ["combined_signals", "category_outlier"]


def test_reason_split_round_trip(spark):
    df = spark.createDataFrame([("a; b",), (" a ;; b ;",), ("",), (None,)], "r string")
    out = [r.l for r in df.select(split_reasons("r").alias("l")).collect()]
    assert out == [["a", "b"], ["a", "b"], [], []]
    joined = df.select(F.array_join(split_reasons("r"), "; ").alias("j")).collect()[0].j
    assert joined == "a; b"


def test_nan_never_produced(spark):
    _, lk = lookups_for(spark, [dict(amount_czk=-5.0), dict(amount_czk=5.0)])
    batch = add_keys(invoice_rows(spark, [dict(amount_czk=-3.0), dict(amount_czk=None)]))
    out = add_features(batch, lk, None, ["log_amount", "amount_zscore_in_category"]).collect()
    for r in out:
        for v in (r.log_amount, r.amount_zscore_in_category):
            assert v is None or not math.isnan(v)
