"""Feature jobs: each scalar feature, the fitted lookups and the feature matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions import flags
from ..operators.features import add_features
from ..operators.lookups import apply_category, apply_holidays, apply_vendor_frequency
from ..operators.scaling import apply_scaler, fit_scaler
from .common import Workspace


def log_amount(spark: SparkSession, folder: str) -> DataFrame:
    """ln(1 + amount) per current invoice; null for null amounts and amounts <= -1."""
    cur = Workspace(spark, folder).merged
    return cur.select("invoice_id", flags.log_amount("amount_czk").alias("log_amount"))


def is_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """1 for current invoices issued on a Saturday or Sunday."""
    cur = Workspace(spark, folder).merged
    return cur.select("invoice_id", flags.is_weekend("issued_on").alias("is_weekend"))


def is_holiday(spark: SparkSession, folder: str) -> DataFrame:
    """1 for current invoices issued on a day of the holiday calendar."""
    ws = Workspace(spark, folder)
    return apply_holidays(ws.merged, ws.holidays).select("invoice_id", F.col("is_holiday").cast("int"))


def missing_po(spark: SparkSession, folder: str) -> DataFrame:
    """1 for current invoices whose PO is null or empty (white space counts as present)."""
    cur = Workspace(spark, folder).merged
    return cur.select("invoice_id", flags.missing_po("po_number").alias("missing_po"))


def round_sum_flag(spark: SparkSession, folder: str) -> DataFrame:
    """1 for current invoices whose amount rounded to cents is a multiple of 10000 and >= 10000."""
    cur = Workspace(spark, folder).merged
    return cur.select("invoice_id", flags.round_sum("amount_czk").alias("round_sum_flag"))


def days_to_due(spark: SparkSession, folder: str) -> DataFrame:
    """Signed days from issue to due date per current invoice."""
    cur = Workspace(spark, folder).merged
    return cur.select("invoice_id", flags.days_to_due("issued_on", "due_on").alias("days_to_due"))


def fit_vendor_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per vendor_key."""
    return Workspace(spark, folder).for_training().lookups.vendor_frequency


def fit_category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample std of amount per training category."""
    return Workspace(spark, folder).for_training().lookups.category_stats


def fit_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based index of the sorted distinct training categories."""
    return Workspace(spark, folder).for_training().lookups.category_index


def vendor_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Training count of each scoring invoice's vendor; 0 when unseen."""
    ws = Workspace(spark, folder)
    return apply_vendor_frequency(ws.scoring, ws.lookups.vendor_frequency).select("invoice_id", "vendor_frequency")


def category_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Amount z-score of each scoring invoice within its training category."""
    ws = Workspace(spark, folder)
    return apply_category(ws.scoring, ws.lookups).select("invoice_id", "amount_zscore_in_category")


def category_idx(spark: SparkSession, folder: str) -> DataFrame:
    """Training index of each scoring invoice's category; -1 when null or unseen."""
    ws = Workspace(spark, folder)
    return apply_category(ws.scoring, ws.lookups).select("invoice_id", "category_idx")


def features_train(spark: SparkSession, folder: str) -> DataFrame:
    """The nine features of the training rows, lookups fitted on those rows."""
    ws = Workspace(spark, folder).for_training()
    return ws.training_features().select("invoice_id", *config.FEATURES)


def features_score(spark: SparkSession, folder: str) -> DataFrame:
    """The nine features of the scoring rows, lookups frozen from the training rows."""
    ws = Workspace(spark, folder)
    return ws.scoring_features().select("invoice_id", *config.FEATURES)


def features_scheduled(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled variant: eight features, round-sum test on the unrounded amount."""
    ws = Workspace(spark, folder).for_training()
    feats = add_features(ws.training, ws.lookups, None, config.SCHEDULED_FEATURES, rounded_round_sum=False)
    return feats.select("invoice_id", *config.SCHEDULED_FEATURES)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Training features centred and divided by their population std (constant: 1)."""
    feats = features_train(spark, folder).persist()
    mean, std = fit_scaler(feats, config.FEATURES)
    return apply_scaler(feats, config.FEATURES, mean, std)
