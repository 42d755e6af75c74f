"""Exploration: category summary, amount histogram, red-flag shortlist, labels, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import flags


def category_summary(current: DataFrame) -> DataFrame:
    """Count, total and mean amount per category_key, largest total first (null totals last)."""
    out = current.groupBy(F.col("category_key").alias("category")).agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.sum("amount_czk").alias("total_amount"),
        F.avg("amount_czk").alias("mean_amount"),
    )
    return out.orderBy(F.col("total_amount").desc_nulls_last(), F.col("category").asc_nulls_first())


def amount_histogram(current: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width bins of log10(amount) from min to max over positive amounts; the last bin is closed.

    The range comes from one aggregate; rows are bucketed by expression and
    counted with partial aggregation; empty bins are filled from a generated
    range of bin numbers.
    """
    spark = current.sparkSession
    x = current.filter(F.col("amount_czk") > 0).select(F.log10("amount_czk").alias("x"))
    r = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if r["lo"] is None:
        return frame.select("bin", F.lit(None).cast("double").alias("bin_lo"), F.lit(None).cast("double").alias("bin_hi"),
                            F.lit(0).cast("long").alias("n_invoices"))
    lo, hi = float(r["lo"]), float(r["hi"])
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    out = frame.join(F.broadcast(counts), "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_invoices"),
    ).orderBy("bin")


def shortlist_condition() -> F.Column:
    """High amount without PO, amount divisible by 10000 (unrounded, no floor), or a weekend day."""
    a = F.col("amount_czk")
    no_po = flags.missing_po("po_number") == 1
    return (
        F.coalesce(no_po & (a > config.HIGH_AMOUNT), F.lit(False))
        | F.coalesce((a % F.lit(config.ROUND_UNIT)) == 0, F.lit(False))
        | F.coalesce(flags.is_weekend("issued_on") == 1, F.lit(False))
    )


def rule_shortlist(current: DataFrame) -> DataFrame:
    """Invoices hit by a red-flag rule, with the English day name of their issue date."""
    return current.filter(shortlist_condition()).select(
        "invoice_id", "vendor", "amount_czk", "issued_on", "po_number",
        F.date_format("issued_on", "EEEE").alias("issued_dow"),
    )


def rule_hit_rate(current: DataFrame) -> DataFrame:
    """Rows hit by the shortlist rules, all rows and their share (null when there are none)."""
    return current.agg(
        F.count_if(shortlist_condition()).alias("n_hits"),
        F.count(F.lit(1)).alias("n_rows"),
    ).withColumn("hit_share", F.try_divide(F.col("n_hits"), F.col("n_rows")))


def label_distribution(current: DataFrame) -> DataFrame:
    """A total row (type null) and one row per anomaly type, over labelled invoices."""
    labelled = current.filter(F.col("is_anomaly").isNotNull())
    total = labelled.agg(
        F.lit(None).cast("string").alias("anomaly_type"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_anomaly") == 1).alias("n_anomalies"),
    )
    per_type = (
        labelled.filter((F.col("is_anomaly") == 1) & F.col("anomaly_type").isNotNull() & (F.col("anomaly_type") != ""))
        .groupBy("anomaly_type")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("n_anomalies", F.col("n_rows"))
    )
    total = total.persist()
    n_all = total.first()["n_rows"]
    both = total.unionByName(per_type)
    return both.select(
        "anomaly_type", "n_rows", "n_anomalies",
        F.try_divide(F.col("n_anomalies"), F.lit(n_all).cast("long")).alias("anomaly_rate"),
    )


def sample_rows(current: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """``n`` invoices chosen by a seeded hash of their id: repeatable and independent of partitioning."""
    h = F.xxhash64(F.lit(seed), F.col("invoice_id"))
    return (
        current.orderBy(h, F.col("invoice_id"))
        .limit(n)
        .select("invoice_id", "vendor", "category", "amount_czk", "issued_on", "po_number")
    )
