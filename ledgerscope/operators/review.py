"""Reason codes, the ranked review queue and its top k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.reasons import reason_list, reason_text
from .ranking import number_rows

QUEUE_COLUMNS = ("invoice_id", "vendor", "amount_czk", "issued_on", "po_number", "approver", "anomaly_score", "reason")


def add_reasons(df: DataFrame) -> DataFrame:
    """Add ``reason``: the codes of the five rules joined by '; ', or the fallback code.

    ``df`` must carry the nine features and ``amount_czk``. Applied to every row,
    flagged or not.
    """
    return df.withColumn("reason", reason_text(reason_list("amount_czk")))


def add_flag(df: DataFrame) -> DataFrame:
    """Add ``is_flagged``: 1 when the anomaly score is above 0 (exactly 0 is not flagged)."""
    return df.withColumn("is_flagged", F.coalesce(F.col("anomaly_score") > 0, F.lit(False)).cast("int"))


def _order():
    return [F.col("anomaly_score").desc_nulls_last(), F.col("invoice_id").asc()]


def review_queue(scored: DataFrame, columns=QUEUE_COLUMNS) -> DataFrame:
    """Every row ranked by descending anomaly score, ties by invoice_id; ranks 1, 2, ..."""
    ranked = number_rows(scored.select(*columns), _order(), "rank")
    return ranked.select("rank", *columns)


def top_k(scored: DataFrame, k: int = config.TOP_K, columns=QUEUE_COLUMNS) -> DataFrame:
    """The first ``k`` rows of the review queue, with their ranks.

    Planned as a per-partition top-k merged once (no full sort); the ranks are
    numbered over the ``k`` survivors only.
    """
    head = scored.select(*columns).orderBy(*_order()).limit(k)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*_order())).cast("int"))
    return ranked.select("rank", *columns)
