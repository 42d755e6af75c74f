"""Exploration jobs over the current invoice table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import explore
from .common import Workspace
from .ingest import table_profile


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total and mean amount per category, largest total first."""
    return explore.category_summary(Workspace(spark, folder).merged)


def amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sixty equal-width bins of log10 amount with their counts."""
    return explore.amount_histogram(Workspace(spark, folder).current)


def rule_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices hit by simple red-flag rules, with the day name."""
    return explore.rule_shortlist(Workspace(spark, folder).merged)


def rule_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How many current invoices the red-flag rules hit, and their share."""
    return explore.rule_hit_rate(Workspace(spark, folder).merged)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly count and rate, and the count per anomaly type."""
    return explore.label_distribution(Workspace(spark, folder).merged)


def sample_rows(spark: SparkSession, folder: str, n: int = 5, seed: int = 0) -> DataFrame:
    """A seeded, repeatable sample of current invoices for spot checks."""
    return explore.sample_rows(Workspace(spark, folder).merged, n, seed)


def explore_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """The exploration walk-through as one long report: ``section, item, metric, value``.

    Sections: ``profile`` (table counts), ``category_summary`` (count, total and
    mean per category), ``amount_histogram`` (count per log10 bin) and
    ``rule_shortlist`` (rows per rule outcome and day name).
    """
    ws = Workspace(spark, folder)
    cur = ws.current.persist()
    prof = table_profile(spark, folder)
    parts = [
        prof.select(F.lit("profile").alias("section"), F.lit(None).cast("string").alias("item"),
                    F.explode(F.map_from_arrays(
                        F.array(*[F.lit(c) for c in prof.columns]),
                        F.array(*[F.col(c).cast("double") for c in prof.columns]))).alias("metric", "value")),
    ]
    cs = explore.category_summary(cur)
    parts.append(cs.select(F.lit("category_summary").alias("section"), F.coalesce("category", F.lit("(none)")).alias("item"),
                           F.explode(F.map_from_arrays(
                               F.array(F.lit("n_invoices"), F.lit("total_amount"), F.lit("mean_amount")),
                               F.array(F.col("n_invoices").cast("double"), "total_amount", "mean_amount"))).alias("metric", "value")))
    hist = explore.amount_histogram(cur)
    parts.append(hist.select(F.lit("amount_histogram").alias("section"), F.col("bin").cast("string").alias("item"),
                             F.lit("n_invoices").alias("metric"), F.col("n_invoices").cast("double").alias("value")))
    short = explore.rule_shortlist(cur).groupBy("issued_dow").count()
    parts.append(short.select(F.lit("rule_shortlist").alias("section"), F.col("issued_dow").alias("item"),
                              F.lit("n_invoices").alias("metric"), F.col("count").cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
