"""Vendor history jobs: profiles, leave-one-out histories, new vendors, history texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import Wording, history_block
from ..operators.history import HISTORY_COLUMNS, history_excluding, vendor_profile as exact_profile
from ..operators.history import vendor_profile_approx as approx_profile
from ..session import persist
from .common import Workspace


def vendor_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact per-vendor history over training invoices."""
    return exact_profile(Workspace(spark, folder).training)


def vendor_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per-vendor history over training invoices with sketch-based percentiles."""
    return approx_profile(Workspace(spark, folder).training)


def scoring_histories(ws: Workspace, few: DataFrame | None = None) -> DataFrame:
    """Each scoring invoice's vendor history over all other current invoices.

    ``few`` limits this to the ``invoice_id`` values it lists, up to a hundred or so;
    then only the invoices of their vendors are read further.
    """
    if few is None:
        return history_excluding(ws.current, ws.scoring)
    asked = persist(ws.scoring.join(F.broadcast(few.select("invoice_id")), "invoice_id", "left_semi"))
    vendors = F.broadcast(asked.select("vendor_key").distinct())
    return history_excluding(ws.current.join(vendors, "vendor_key", "left_semi"), asked)


def vendor_history_excluding(spark: SparkSession, folder: str) -> DataFrame:
    """For each scoring invoice, its vendor's statistics over every other current invoice."""
    return scoring_histories(Workspace(spark, folder))


def new_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring invoices whose vendor has no other current invoice."""
    ws = Workspace(spark, folder)
    once = ws.current.groupBy("vendor_key").agg(F.count("*").alias("n")).where("n = 1")
    return ws.scoring.join(once, "vendor_key", "left_semi").select("invoice_id", "vendor", "vendor_key", "amount_czk")


def with_multiple(ws: Workspace, few: DataFrame | None = None) -> DataFrame:
    """Histories joined back to their invoices, with the amount as a multiple of the median."""
    h = scoring_histories(ws, few)
    rows = ws.scoring.select("invoice_id", "vendor", "amount_czk")
    out = rows.join(h, "invoice_id")
    med = F.col("amount_median")
    return out.withColumn("multiple_of_median", F.when(med > 0, F.col("amount_czk") / med))


def multiple_of_median(spark: SparkSession, folder: str) -> DataFrame:
    """Each scoring invoice's amount over its vendor's historical median (null unless positive)."""
    return with_multiple(Workspace(spark, folder)).select("invoice_id", "multiple_of_median")


def history_texts(ws: Workspace, few: DataFrame | None = None, wording: Wording = Wording()) -> DataFrame:
    """``invoice_id, vendor_key, history_text`` for every scoring invoice, or for those of ``few``."""
    h = with_multiple(ws, few)
    cols = {c: F.col(c) for c in HISTORY_COLUMNS}
    text = history_block(F.col("vendor"), cols, F.col("multiple_of_median"), wording)
    return h.select("invoice_id", "vendor_key", text.alias("history_text"))


def history_text(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor history of each scoring invoice rendered as a prompt text block."""
    return history_texts(Workspace(spark, folder))


def vendor_history_queue(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """The leave-one-out vendor history of the first ``k`` invoices of the review queue, in rank order.

    These are the histories the explanation prompts carry. The statistics are
    those of ``vendor_history_excluding``; only the ``k`` queue rows are looked up.
    """
    from ..operators.review import top_k
    from .scoring import scored_batch

    ws = Workspace(spark, folder)
    head = top_k(scored_batch(ws), k).select("rank", "invoice_id")
    head = persist(head)
    return head.join(scoring_histories(ws, head), "invoice_id").select("rank", *HISTORY_COLUMNS).orderBy("rank")
