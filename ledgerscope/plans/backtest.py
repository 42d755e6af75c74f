"""Backtest jobs: injected anomalies and duplicates, duplicate detection, detector quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import backtest
from ..operators.features import add_features
from ..operators.forest import score
from ..operators.metrics import roc_auc
from ..session import persist
from .common import Workspace

INJECTED_COLUMNS = ("invoice_id", "vendor", "amount_czk", "issued_on", "due_on", "po_number", "injected_kind", "is_injected")


def inject_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Current invoices with a key-chosen share turned into labelled anomalies of five kinds."""
    return backtest.inject_anomalies(Workspace(spark, folder).merged).select(*INJECTED_COLUMNS)


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Current invoices plus labelled duplicate copies of key-chosen ones."""
    return backtest.inject_duplicates(Workspace(spark, folder).merged).select(*INJECTED_COLUMNS)


def duplicate_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Current invoices repeating an earlier one of the same vendor and amount within 7 days."""
    return backtest.detect_duplicates(Workspace(spark, folder).current)


def backtest_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Inject anomalies and duplicates into the scoring rows, score them, measure detection.

    Lookups stay those of the untouched training rows. One row: rows scored,
    rows injected, ROC-AUC over the injected label, injected rows flagged.
    """
    ws = Workspace(spark, folder)
    forest = ws.newest_forest()
    rows = backtest.inject_anomalies(ws.scoring).unionByName(backtest.duplicate_copies(ws.scoring))
    feats = add_features(rows, ws.lookups, ws.holidays, config.FEATURES)
    scored = persist(score(feats, forest).select("invoice_id", "is_injected", "anomaly_score"))
    auc = roc_auc(scored, "anomaly_score", "is_injected").first()
    flagged = scored.filter((F.col("is_injected") == 1) & (F.col("anomaly_score") > 0)).count()
    out = spark.createDataFrame(
        [(auc["n_rows"], auc["n_positives"], auc["roc_auc"], flagged)],
        "n_rows bigint, n_injected bigint, roc_auc double, n_injected_flagged bigint",
    )
    scored.unpersist()
    return out
