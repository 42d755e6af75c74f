"""Global numbering, positions within hot groups, exact quantiles and leave-one-out vendor history."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerscope.operators.history import history_excluding, vendor_profile, vendor_profile_approx
from ledgerscope.operators.ranking import number_rows


def test_number_rows_with_heavy_ties(spark):
    rnd = random.Random(1)
    rows = [(f"id{i:05d}", 1.0 if i % 3 == 0 else rnd.random()) for i in range(5000)]
    df = spark.createDataFrame(rows, "id string, s double").repartition(6)
    got = number_rows(df, [F.col("s").desc(), F.col("id").asc()]).orderBy("rank").collect()
    expect = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [r.rank for r in got] == list(range(1, 5001))
    assert [r.id for r in got] == [e[0] for e in expect]


def history_rows(spark, rows):
    return spark.createDataFrame(
        rows, "invoice_id string, vendor_key string, category_key string, amount_czk double, issued_on date, po_number string"
    )


def test_profile_example(spark):
    d = dt.date(2025, 3, 5)
    df = history_rows(spark, [("a", "v", "b", 1.0, d, "PO"), ("b", "v", "a", 2.0, d, None), ("c", "v", "b", 4.0, d, ""),
                              ("d", "v", "a", 10.0, dt.date(2025, 3, 8), "PO")])
    r = vendor_profile(df).first()
    assert (r.amount_p10, r.amount_median, r.amount_p90) == pytest.approx((1.3, 3.0, 8.2))
    assert r.typical_category == "a" and r.typical_category_count == 2
    assert r.missing_po_count == 2 and r.weekend_count == 1 and r.last_seen == dt.date(2025, 3, 8)
    a = vendor_profile_approx(df).first()
    assert a.amount_median in (2.0, 4.0) and a.typical_category == "a"


def brute_history(pdf, qid):
    me = pdf[pdf.invoice_id == qid].iloc[0]
    h = pdf[(pdf.vendor_key == me.vendor_key) & (pdf.invoice_id != qid)]
    if len(h) == 0:
        return dict(n=0)
    am = h.amount_czk.dropna().sort_values().to_numpy()
    cats = h.category_key.dropna()
    if len(cats):
        vc = cats.value_counts()
        best = sorted(vc.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    else:
        best = (None, None)
    return dict(
        n=len(h),
        amount_median=np.quantile(am, 0.5) if len(am) else None,
        amount_p10=np.quantile(am, 0.1) if len(am) else None,
        amount_p90=np.quantile(am, 0.9) if len(am) else None,
        amount_max=am.max() if len(am) else None,
        typical_category=best[0],
        typical_category_count=best[1],
        missing_po_count=int((h.po_number.fillna("") == "").sum()),
        last_seen=h.issued_on.max(),
    )


def test_history_excluding_matches_brute_force(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(1500):
        vendor = "hot" if i % 3 == 0 else f"v{rnd.randint(0, 40)}"
        amount = None if rnd.random() < 0.05 else float(rnd.choice([100, 200, 250, 1000, rnd.randint(1, 5000)]))
        cat = None if rnd.random() < 0.1 else rnd.choice(["a", "b", "c"])
        day = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        po = rnd.choice([None, "", " ", "PO-1"])
        rows.append((f"INV-{i:05d}", vendor, cat, amount, day, po))
    rows.append(("INV-99999", "lonely", "a", 5.0, dt.date(2025, 2, 1), "PO"))
    df = history_rows(spark, rows)
    queries = df.filter(F.col("invoice_id") > "INV-01200")
    got = {r.invoice_id: r for r in history_excluding(df, queries).collect()}
    pdf = pd.DataFrame(rows, columns=["invoice_id", "vendor_key", "category_key", "amount_czk", "issued_on", "po_number"])
    assert len(got) == (pdf.invoice_id > "INV-01200").sum()
    for qid, r in got.items():
        e = brute_history(pdf, qid)
        assert r.n == e["n"], qid
        if e["n"] == 0:
            assert r.is_new_vendor and r.amount_median is None
            continue
        for k in ("amount_median", "amount_p10", "amount_p90", "amount_max"):
            assert (r[k] is None and e[k] is None) or r[k] == pytest.approx(e[k]), (qid, k)
        for k in ("typical_category", "typical_category_count", "missing_po_count", "last_seen"):
            assert r[k] == e[k], (qid, k, r[k], e[k])
