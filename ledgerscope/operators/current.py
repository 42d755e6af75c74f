"""The current invoice table: one row per invoice_id, its latest delivered version."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.keys import category_key, vendor_key
from ..sources.schemas import INVOICE_COLUMNS

CURRENT_COLUMNS = (
    "invoice_id",
    "vendor",
    "vendor_key",
    "category",
    "category_key",
    "amount_czk",
    "issued_on",
    "due_on",
    "po_number",
    "cost_center",
    "approver",
    "is_anomaly",
    "anomaly_type",
    "batch_id",
    "ingested_at",
)


def latest_versions(invoices: DataFrame, last: str = INVOICE_COLUMNS[-1]) -> DataFrame:
    """Keep, per invoice_id, the version with the latest (ingested_at, batch_id).

    One aggregation keyed by invoice_id: the maximum of a struct that leads with
    (ingested_at, batch_id). Partial aggregation collapses exact repeats and
    re-sent copies before the shuffle. Versions of one id within one batch are
    identical, so the remaining fields never decide.

    Invoice columns after ``last`` are left out. They come last in the struct too,
    so the others keep their values even where versions tie.
    """
    rest = INVOICE_COLUMNS[1:INVOICE_COLUMNS.index(last) + 1]
    best = F.max(F.struct("ingested_at", "batch_id", *rest))
    return invoices.groupBy("invoice_id").agg(best.alias("_v")).select("invoice_id", "_v.*")


def add_keys(df: DataFrame) -> DataFrame:
    """Add vendor_key and category_key, the matching forms of vendor and category."""
    return df.withColumn("vendor_key", vendor_key("vendor")).withColumn(
        "category_key", category_key("category")
    )


def current_invoices(invoices: DataFrame) -> DataFrame:
    """Merge all delivered versions into the current table, with matching keys."""
    return add_keys(latest_versions(invoices)).select(*CURRENT_COLUMNS)


def training_rows(current: DataFrame, split: _dt.date = config.SPLIT_DATE) -> DataFrame:
    """Current invoices issued before the split day."""
    return current.filter(F.col("issued_on") < F.lit(split))


def scoring_rows(current: DataFrame, split: _dt.date = config.SPLIT_DATE) -> DataFrame:
    """Current invoices issued on or after the split day."""
    return current.filter(F.col("issued_on") >= F.lit(split))
