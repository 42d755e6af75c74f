"""Runs of invoices of one vendor and cost centre that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEY = ("vendor_key", "cost_center")
_EXACT = "decimal(38,6)"


def split_bills(invoices: DataFrame, limit: float, gap_days: int = 7) -> DataFrame:
    """Invoices of up to ``limit`` in runs that together exceed it, with the run's days, count and total.

    A run goes on as long as each invoice is issued at most ``gap_days`` days after the one
    before. A null cost centre is one of its own. Invoices are added up by day first, so a
    window holds days, not the invoices of a large vendor.
    """
    small = invoices.where((F.col("amount_czk") > 0) & (F.col("amount_czk") <= limit))
    days = small.groupBy(*_KEY, "issued_on").agg(F.count("*").alias("n"), F.sum(F.col("amount_czk").cast(_EXACT)).alias("amount"))
    in_order = Window.partitionBy(*_KEY).orderBy("issued_on")
    starts = F.coalesce(F.datediff("issued_on", F.lag("issued_on").over(in_order)) > gap_days, F.lit(True))
    runs = days.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order))
    whole = Window.partitionBy(*_KEY, "run")
    found = runs.select(*(F.col(k).alias(f"_{k}") for k in (*_KEY, "issued_on")), F.min("issued_on").over(whole).alias("run_from"),
                        F.max("issued_on").over(whole).alias("run_to"), F.sum("n").over(whole).alias("run_invoices"),
                        F.round(F.sum("amount").over(whole), 2).cast("double").alias("run_total")).where(F.col("run_total") > limit)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*_KEY, "issued_on")]
    return small.join(found, same).select("invoice_id", *_KEY, "issued_on", "amount_czk", "run_from", "run_to",
                                          "run_invoices", "run_total")
