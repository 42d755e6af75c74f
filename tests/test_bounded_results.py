"""Queries whose result is bounded rather than fixed: sketch percentiles, sketch threshold, retraining laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope import config
from ledgerscope.operators.forest import score
from ledgerscope.plans import history, scoring
from ledgerscope.plans.common import Workspace
from tests.conftest import scale_folder


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_vendor_percentiles_are_close_ranks(spark, scale):
    folder = scale_folder(scale)
    ws = Workspace(spark, folder)
    approx = {r.vendor_key: r for r in history.vendor_profile_approx(spark, folder).collect()}
    exact = {r.vendor_key: r for r in history.vendor_profile(spark, folder).collect()}
    amounts = {}
    for r in ws.training.filter(F.col("amount_czk").isNotNull()).select("vendor_key", "amount_czk").collect():
        amounts.setdefault(r.vendor_key, []).append(r.amount_czk)
    assert approx.keys() == exact.keys()
    for key, a in approx.items():
        e = exact[key]
        for col in ("n", "amount_max", "typical_category", "typical_category_count", "missing_po_count",
                    "weekend_count", "round_sum_count", "last_seen"):
            assert a[col] == e[col], (key, col)
        vals = sorted(amounts.get(key, []))
        m = len(vals)
        for col, q in (("amount_median", 0.5), ("amount_p10", 0.1), ("amount_p90", 0.9)):
            if m == 0:
                assert a[col] is None
                continue
            positions = [i + 1 for i, v in enumerate(vals) if v == a[col]]
            assert positions, (key, col)
            assert min(abs(p - q * m) for p in positions) <= 0.01 * m + 1, (key, col)


def test_approx_threshold_rank(spark):
    folder = scale_folder("sf0.001")
    t = scoring.iforest_threshold_approx(spark, folder).first()
    ws = Workspace(spark, folder)
    raw = np.array([r.raw_score for r in scoring.training_raw_scores(ws, ws.newest_forest()).collect()])
    assert t.n_rows == len(raw)
    below = (raw < t.threshold).sum()
    assert abs(below - 0.97 * len(raw)) <= 0.001 * len(raw) + 1
    exact = scoring.iforest_threshold(spark, folder).first().threshold
    assert exact == pytest.approx(float(np.quantile(raw, 0.97)), rel=1e-12)
