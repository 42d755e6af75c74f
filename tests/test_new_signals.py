"""Similar vendor names, split bills, drift, attribution and monthly retraining, against plain calculations."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerscope import config
from ledgerscope.operators.attribution import attribute, expected_lengths, path_contributions
from ledgerscope.operators.digit_test import EXACT_UPTO, p_value, upper_tail
from ledgerscope.operators.drift import distribution_distance
from ledgerscope.operators.current import current_invoices
from ledgerscope.operators.features import add_features
from ledgerscope.operators.forest import Forest, collect_forest, mean_path_length, score
from ledgerscope.operators.invoice_runs import split_bills
from ledgerscope.operators.rings import suspicion
from ledgerscope.operators.similar_names import shortened_forms, similar_names
from ledgerscope.plans import monitoring, scoring
from ledgerscope.plans.common import Workspace
from tests.conftest import scale_folder


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def all_pairs(names, most):
    found = ((a, b, edits(a, b)) for a, b in itertools.combinations(sorted(set(names)), 2))
    return {(a, b, n) for a, b, n in found if n <= most}


@given(st.text("ab𝒞č", max_size=8), st.text("ab𝒞č", max_size=8))
@settings(max_examples=300, deadline=None)
def test_names_within_two_edits_share_a_shortened_form(a, b):
    shared = set(shortened_forms(a, 2)) & set(shortened_forms(b, 2))
    assert shared or edits(a, b) > 2


def test_similar_names_are_all_pairs_within_the_edits(spark):
    rng = random.Random(0)
    names = ["".join(rng.choices("abčd ", k=rng.randint(0, 7))) for _ in range(250)]
    names += ["a long supplier name " * 12, "a long supplier name " * 12 + "x", "𝒞 emoji 🙂", "𝒞 emojy 🙃"]
    table = spark.createDataFrame([(n,) for n in names + names[:50] + [None]], "name string")
    for most in (1, 2):
        assert {tuple(r) for r in similar_names(table, most).collect()} == all_pairs(names, most)
    assert similar_names(table.limit(0)).count() == 0


def test_shortened_forms_never_pass_through_the_driver(spark):
    names = spark.range(3).select(F.concat(F.lit("supplier "), "id").alias("name"))  # made up; small enough to broadcast
    found = similar_names(names)
    assert found.count() == 3
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_vendor_aliases_are_complete(spark, scale):
    folder = scale_folder(scale)
    current = Workspace(spark, folder).merged.select("vendor_key", "issued_on").toPandas()
    vendors = current.groupby("vendor_key")["issued_on"].agg(["size", "min"])
    want = {(a, b, n, vendors["size"][a], vendors["size"][b], vendors["min"][a], vendors["min"][b])
            for a, b, n in all_pairs(vendors.index, 2)}
    assert {tuple(r) for r in monitoring.vendor_aliases(spark, folder).collect()} == want


def test_bills_split_over_midnight_and_month_ends_are_found(spark):
    day = dt.date
    rows = [("a", "v", "c", day(2025, 12, 30), 60000.0), ("b", "v", "c", day(2026, 1, 6), 40000.5),  # 7 days: one run
            ("c", "v", "c", day(2026, 1, 14), 99999.0),  # 8 days: another
            ("d", "v", None, day(2026, 1, 1), 100000.0), ("e", "v", None, day(2026, 1, 1), 0.01),
            ("f", "w", "c", day(2026, 1, 1), 100000.0), ("g", "w", "c", day(2026, 1, 2), 100000.01), ("h", "w", "c", day(2026, 1, 2), -5.0)]
    table = spark.createDataFrame(rows, "invoice_id string, vendor_key string, cost_center string, issued_on date, amount_czk double")
    found = {r["invoice_id"]: (r["run_invoices"], r["run_total"], r["run_from"], r["run_to"]) for r in split_bills(table, 100000.0).collect()}
    first = (2, 100000.5, day(2025, 12, 30), day(2026, 1, 6))
    second = (2, 100000.01, day(2026, 1, 1), day(2026, 1, 1))
    assert found == {"a": first, "b": first, "d": second, "e": second}


def distance(a, b):
    a, b = (np.sort([x for x in side if x is not None and x == x]) for side in (a, b))
    if not len(a) or not len(b):
        return None
    at = np.concatenate([a, b])
    return np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()


def test_distances_of_distributions_stay_within_their_error(spark):
    rng = np.random.default_rng(0)
    base = [(float(x), float(rng.integers(3)), 1.0, None) for x in rng.normal(size=5000)]
    other = [(float(x), float(rng.integers(2, 4)), None, 1.0) for x in rng.normal(0.3, 2, size=3000)] + [(None, float("nan"), 5.0, None)]
    schema = "a double, b double, c double, d double"
    rows = spark.createDataFrame(other, schema).withColumn("month", F.lit(1))
    got = {r["feature"]: r for r in distribution_distance(spark.createDataFrame(base, schema), rows, "month", "abcd").collect()}
    for i, name in enumerate("abcd"):
        want = distance([r[i] for r in base], [r[i] for r in other])
        own = got[name]["distance"]
        assert own is None if want is None else abs(own - want) < 0.005
        missing = sum(r[i] is None or r[i] != r[i] for r in other)
        assert got[name]["n_rows"] == 3001 and got[name]["null_share"] == missing / 3001
    four = spark.createDataFrame([(float(i),) for i in (1, 2, 3, 4)], "x double")
    moved = spark.createDataFrame([(float(i), 1) for i in (3, 4, 5, 6)], "x double, m int")
    assert distribution_distance(four, moved, "m", ["x"]).first()["distance"] == 0.5


def test_feature_drift_has_a_row_per_month_and_feature(spark):
    folder = scale_folder("odd")
    ws = Workspace(spark, folder)
    train = ws.training_features().toPandas()
    months = ws.scoring_features().withColumn("month", F.trunc("issued_on", "month")).toPandas().groupby("month")
    got = monitoring.feature_drift(spark, folder).collect()
    assert len(got) == len(months) * len(config.FEATURES)
    for r in got:
        own = months.get_group(r["month"])[r["feature"]]
        want = distance(train[r["feature"]].tolist(), own.tolist())
        assert r["n_rows"] == len(own) and (want is None or abs(r["distance"] - want) < 0.01)


def small_forest(spark):
    # two trees over two features; the second tree has a damaged node that counts as a leaf
    nodes = [(0, 0, 0, 0, 0.5, 1, 2, None), (0, 1, 1, None, None, None, None, 3), (0, 2, 1, 1, 0.0, 3, 4, None),
             (0, 3, 2, None, None, None, None, 1), (0, 4, 2, None, None, None, None, None),
             (1, 0, 0, 1, 1.0, 1, 2, None), (1, 1, 1, 0, None, None, None, 2), (1, 2, 1, None, None, None, None, 4)]
    table = spark.createDataFrame(nodes, "tree_id int, node_id int, depth int, feature_idx int, split_value double, left_id int, "
                                         "right_id int, leaf_size int")
    return Forest("m", ["p", "q"], [0.0, 0.0], [1.0, 1.0], 2, 8, 0.03, 0.0, table)


def test_attribution_equals_a_walk_by_hand(spark):
    c3, c2, c4 = (2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0 for n in (3, 2, 4))
    rows = spark.createDataFrame([("i", 1.0, -1.0), ("j", None, 2.0)], "invoice_id string, p double, q double")
    got = {(r["invoice_id"], r["feature"]): (r["feature_value"], r["contribution"]) for r in attribute(rows, small_forest(spark)).collect()}
    root0 = (3 * (1 + c3) + 2 + 2) / 5
    root1 = (2 * (1 + c2) + 4 * (1 + c4)) / 6
    assert got["i", "p"] == (1.0, pytest.approx((root0 - 2) / 2))
    assert got["i", "q"] == (-1.0, pytest.approx((root1 - 1 - c2) / 2))
    assert got["j", "p"] == (None, pytest.approx((root0 - 1 - c3) / 2))
    assert got["j", "q"] == (2.0, pytest.approx((root1 - 1 - c4) / 2))


def test_contributions_add_up_to_the_score(spark):
    folder = scale_folder("odd")
    ws = Workspace(spark, folder)
    packed = collect_forest(ws.newest_forest())
    expected = expected_lengths(packed)
    x = np.random.default_rng(1).normal(size=(300, 9)) * 2
    total = expected[packed["roots"]].mean() - mean_path_length(x, packed)
    assert np.allclose(path_contributions(x, packed, expected).sum(axis=1), total, atol=1e-9)
    rows = scoring.score_attribution(spark, folder)
    assert rows.count() == ws.scoring.count() * len(ws.newest_forest().feature_names)


def test_p_values_of_even_digits(spark):
    assert p_value(2, 4) == pytest.approx(0.1) and p_value(1, 1) == pytest.approx(1.0)
    counts = np.random.default_rng(0).multinomial(EXACT_UPTO, [0.1] * 10, size=200_000)
    squares = (counts**2).sum(axis=1)
    for s in range(380, 620, 20):
        assert abs(p_value(EXACT_UPTO, s) - (squares >= s).mean()) < 0.005
        # just as good where the chi-square distribution takes over
        assert abs(upper_tail(10 * (s - 1) / EXACT_UPTO - EXACT_UPTO) - p_value(EXACT_UPTO, s)) < 0.01
    folder = scale_folder("odd")
    amounts = Workspace(spark, folder).merged.where("amount_czk > 0").select("vendor_key", "amount_czk").toPandas()
    want = amounts.assign(digit=amounts["amount_czk"].astype("int64") % 10).groupby("vendor_key")["digit"].value_counts().unstack(fill_value=0)
    got = {r["vendor_key"]: r for r in monitoring.vendor_digit_test(spark, folder).collect()}
    assert set(got) == set(want.index)
    for vendor, row in want.iterrows():
        n = row.sum()
        assert got[vendor]["n"] == n and got[vendor]["chi_square"] == pytest.approx(((row - n / 10) ** 2).sum() / (n / 10) + (10 - len(row)) * n / 10, abs=1e-9)


def test_stored_lookups_of_a_month_serve_features(spark, scratch):
    folder = scale_folder("sf0.001")
    monitoring.lookup_refresh(spark, folder, scratch)
    ws = Workspace(spark, folder)
    lookups = monitoring.lookups_of_month(spark, scratch, dt.date(2026, 1, 1))
    assert add_features(ws.scoring, lookups, ws.holidays).count() == ws.scoring.count()
    known = current_invoices(ws.invoices.where("ingested_at < timestamp'2026-02-01 00:00:00'"))
    want = {tuple(r) for r in known.groupBy("vendor_key").count().collect()}
    assert {(r["vendor_key"], r["n"]) for r in lookups.vendor_frequency.collect()} == want


def test_suspicion_solves_its_equations(spark):
    rng = random.Random(5)
    rows = [(f"a{rng.randint(0, 5)}", f"v{rng.randint(0, 30)}", int(rng.random() < 0.1)) for _ in range(300)]
    rows += [("alone", "apart", 0), ("a1", "a1", None)]
    got = {(r["node_kind"], r["node"]): r for r in suspicion(spark.createDataFrame(rows, "approver string, vendor_key string, is_anomaly int")).collect()}
    nodes = sorted(got)
    at = {n: i for i, n in enumerate(nodes)}
    shared, confirmed = np.zeros((len(nodes), len(nodes))), np.zeros(len(nodes))
    for approver, vendor, label in rows:
        i, j = at["approver", approver], at["vendor", vendor]
        shared[i, j] += 1
        shared[j, i] += 1
        confirmed[[i, j]] += label == 1
    size = shared.sum(axis=0)
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * shared / size, 0.15 * confirmed / confirmed.sum())
    assert np.allclose([got[n]["suspicion"] for n in nodes], want, rtol=1e-6, atol=0)
    assert np.allclose([got[n]["lift"] for n in nodes], want / size * size.sum(), rtol=1e-6, atol=0)
    assert got["vendor", "apart"]["suspicion"] == 0 and [got[n]["n_confirmed"] for n in nodes] == confirmed.tolist()
    clean = suspicion(spark.createDataFrame([("a", "v", 0)], "approver string, vendor_key string, is_anomaly int")).collect()
    assert [(r["suspicion"], r["lift"]) for r in clean] == [(None, None)] * 2
