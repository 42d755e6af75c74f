"""Jobs that read training rows only cache just these, and give the same rows as the whole current table."""

import datetime as dt

from ledgerscope.operators.current import latest_versions
from ledgerscope.plans.common import FEATURE_INPUTS, Workspace
from ledgerscope.sources.schemas import INVOICES
from tests.conftest import scale_folder


def test_training_rows_are_those_of_the_current_table(spark):
    ws = Workspace(spark, scale_folder("odd"))
    got, want = ws.for_training().training, ws.training.select(*FEATURE_INPUTS)
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []


def test_leaving_out_the_last_columns_changes_no_other_even_in_a_tie(spark):
    moment = dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc)
    # made-up versions of one invoice that tie in batch and time
    known = [{"vendor": "A", "po_number": "9"}, {"vendor": "B", "po_number": "1", "approver": "x"}, {"vendor": "B", "po_number": "2"}]
    rows = [tuple((v | {"invoice_id": "a", "batch_id": 1, "ingested_at": moment}).get(n) for n in INVOICES.names) for v in known]
    table = spark.createDataFrame(rows, INVOICES)
    few, whole = latest_versions(table, "po_number"), latest_versions(table)
    assert few.collect() == whole.select(*few.columns).collect() and "approver" not in few.columns
