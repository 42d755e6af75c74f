"""Delivery batches that seem to have arrived cut off."""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_code

BELOW_DECLARED = "below_declared"
BELOW_USUAL = "below_usual"


def medians_before(times: list, sizes: list[int]) -> list[float | None]:
    """For each batch, in order of time, the median size of those at an earlier time."""
    known: list[int] = []
    out: list[float | None] = []
    waiting: list[int] = []
    for i, (time, size) in enumerate(zip(times, sizes)):
        if i and time != times[i - 1]:
            for earlier in waiting:
                bisect.insort(known, earlier)
            waiting = []
        waiting.append(size)
        out.append((known[len(known) // 2] + known[(len(known) - 1) // 2]) / 2 if known else None)
    return out


def check_batch_sizes(batches: DataFrame, senders: DataFrame, invoices: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Rows loaded per batch against the rows declared and the usual size of the sender's regular batches.

    The usual size is the median of the batches received before. A sender's batches meet in one task, as
    two numbers each. Columns: batch_id, sender, kind, rows_loaded, declared_rows, usual_rows, hold_reason.
    """
    ship_code(batches.sparkSession)
    names = senders.select("batch_id", F.lower(F.trim("sender")).alias("sender"))
    loaded = invoices.groupBy("batch_id").agg(F.count("*").alias("rows_loaded"))
    rows = batches.join(names, "batch_id", "left").join(loaded, "batch_id", "left").fillna(0, ["rows_loaded"])

    def usual(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("received_at")
        medians = medians_before(pdf["received_at"].tolist(), pdf["rows_loaded"].tolist())
        return pd.DataFrame({"batch_id": pdf["batch_id"], "usual_rows": pd.Series(medians, index=pdf.index, dtype=float)})

    regular = rows.where((F.col("kind") == "regular") & F.col("sender").isNotNull())
    medians = regular.select("sender", "batch_id", "received_at", "rows_loaded").groupBy("sender").applyInPandas(
        usual, "batch_id long, usual_rows double")
    reason = (F.when(F.col("rows_loaded") < F.col("declared_rows"), BELOW_DECLARED)
              .when(F.col("rows_loaded") <= least_share * F.col("usual_rows"), BELOW_USUAL))
    medians = medians.select("batch_id", F.nanvl("usual_rows", F.lit(None).cast("double")).alias("usual_rows"))
    return rows.join(medians, "batch_id", "left").select(
        "batch_id", "sender", "kind", "rows_loaded", "declared_rows", "usual_rows", reason.alias("hold_reason"))
