"""Jobs whose output is shaped by purpose: samples, the exploration report, history and prompt texts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerscope.functions.text import Wording, grouped_int, history_block, invoice_block
from ledgerscope.operators.explore import sample_rows
from ledgerscope.plans import exploration
from ledgerscope.plans.common import Workspace
from tests.conftest import scale_folder


def test_sample_is_repeatable_and_partition_free(spark):
    cur = Workspace(spark, scale_folder("sf0.001")).current
    a = [r.invoice_id for r in sample_rows(cur.repartition(1), 7, seed=3).collect()]
    b = [r.invoice_id for r in sample_rows(cur.repartition(9), 7, seed=3).collect()]
    c = [r.invoice_id for r in sample_rows(cur, 7, seed=4).collect()]
    assert a == b and len(set(a)) == 7 and a != c
    assert sample_rows(cur.limit(3), 10).count() == 3


def test_exploration_report_has_every_section(spark):
    rep = exploration.explore_invoices(spark, scale_folder("sf0.001"))
    sections = {r.section: r.n for r in rep.groupBy("section").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(sections) == {"profile", "category_summary", "amount_histogram", "rule_shortlist"}
    assert sections["amount_histogram"] == 60 and sections["profile"] == 5


def test_amounts_group_half_even(spark):
    df = spark.createDataFrame([(1234566.5,), (1234567.5,), (999.4,), (-1234.0,)], "x double")
    assert [r.t for r in df.select(grouped_int(F.col("x")).alias("t")).collect()] == [
        "1 234 566", "1 234 568", "999", "-1 234"]


def history_cols(row):
    return {k: F.lit(v) for k, v in row.items()}


def test_history_block_lines(spark):
    base = dict(n=4, is_new_vendor=False, amount_median=1000.0, amount_p10=100.0, amount_p90=2000.0,
                amount_max=5000.0, typical_category="office", typical_category_count=3, missing_po_count=1,
                weekend_count=0, round_sum_count=0, last_seen=dt.date(2025, 3, 1))
    df = spark.range(1)
    texts = {}
    for m in (0.5, 0.51, 1.99, 2.0):
        texts[m] = df.select(history_block(F.lit("Acme"), history_cols(base), F.lit(m)).alias("t")).first().t
    assert [len(texts[m].split("\n")) for m in (0.5, 0.51, 1.99, 2.0)] == [8, 7, 7, 8]
    heading, *lines = texts[0.51].splitlines()
    assert "Acme" in heading and "4" in heading
    for fact in ("1 000", "100", "2 000", "5 000", "office", "3/4", "1/4", "0/4", "2025-03-01"):
        assert any(fact in line for line in lines)
    own = Wording(history=("{category}: {median}",), history_heading="{vendor}", far_from_median="{multiple}x")
    text = df.select(history_block(F.lit("Acme"), history_cols(base), F.lit(3.0), own).alias("t")).first().t
    assert text == "Acme\n* office: 1 000\n* 3.0x"
    new = dict(base, n=0, is_new_vendor=True)
    one = df.select(history_block(F.lit("Acme"), history_cols(new), F.lit(None).cast("double")).alias("t")).first().t
    assert "\n" not in one and "Acme" in one


def test_prompt_lists_reasons_or_none_and_omits_missing_fields(spark):
    df = spark.createDataFrame([("INV-1", None, 1234.5, ["round_amount", "category_outlier"]), ("INV-2", "PO-7", 10.0, [])],
                               "invoice_id string, po_number string, amount_czk double, codes array<string>")
    rows = df.select(invoice_block({"invoice_id": F.col("invoice_id"), "po_number": F.col("po_number"),
                                    "amount_czk": F.col("amount_czk")}, F.lit(0.12345), F.col("codes"), None).alias("u")).collect()
    first, second = rows[0].u, rows[1].u
    assert "po_number" not in first and "1234.50" in first and "0.123" in first
    assert first.index("round_amount") < first.index("category_outlier")
    assert "PO-7" in second and "round_amount" not in second and Wording().no_rule in second


def test_workspace_release_drops_caches(spark):
    ws = Workspace(spark, scale_folder("sf0.001"))
    n = ws.scoring_features().count()
    assert ws.current.is_cached
    cur = ws.current
    ws.release()
    assert not cur.is_cached
    assert ws.scoring_features().count() == n
