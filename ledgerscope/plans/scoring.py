"""Scoring jobs: model scores, flags, reason codes, the review queue and its export."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.reasons import split_reasons
from ..operators.attribution import attribute
from ..operators.forest import Forest, forest_from_tables, score
from ..operators.quantiles import exact_quantile
from ..operators.review import QUEUE_COLUMNS, add_flag, add_reasons, review_queue as rank_queue, top_k
from ..session import new_work_dir, persist
from ..sources.csv_io import write_single_csv
from ..sources.tables import read_table
from .common import Workspace


def scored_batch(ws: Workspace, forest: Forest | None = None) -> DataFrame:
    """Scoring rows with the nine features, raw and anomaly scores, flag and reason."""
    forest = forest or ws.newest_forest()
    scored = score(ws.scoring_features(), forest)
    return add_reasons(add_flag(scored))


def iforest_score(spark: SparkSession, folder: str) -> DataFrame:
    """Raw score and anomaly score (raw minus cut-off) of each scoring invoice, newest model."""
    return scored_batch(Workspace(spark, folder)).select("invoice_id", "raw_score", "anomaly_score")


def iforest_flag(spark: SparkSession, folder: str) -> DataFrame:
    """1 for scoring invoices whose anomaly score is above 0."""
    return scored_batch(Workspace(spark, folder)).select("invoice_id", "is_flagged")


def reason_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered reason codes of every scoring invoice, joined by '; '."""
    ws = Workspace(spark, folder)
    return add_reasons(ws.scoring_features()).select("invoice_id", "reason")


def reason_split(spark: SparkSession, folder: str) -> DataFrame:
    """The stored reason strings split back into lists of codes."""
    return reason_codes(spark, folder).select("invoice_id", split_reasons("reason").alias("reason_list"))


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The whole scoring batch ranked by descending anomaly score."""
    return rank_queue(scored_batch(Workspace(spark, folder)))


def review_top_k(spark: SparkSession, folder: str, k: int = config.TOP_K) -> DataFrame:
    """The first ``k`` rows of the review queue (k = 5, 15 or 25)."""
    return top_k(scored_batch(Workspace(spark, folder)), k)


def score_and_queue(spark: SparkSession, folder: str, out_dir: str | None = None,
                    run_date: _dt.date | None = None) -> DataFrame:
    """Score the batch with the newest model, write the ranked queue, export its top 25.

    The queue is written as Parquet under ``out_dir/queue``; ranks 1-25 go to one
    CSV file named by the run date under ``out_dir/export``. Returns the queue as
    written.
    """
    out_dir = out_dir or new_work_dir(spark, "score_and_queue")
    run_date = run_date or _dt.datetime.now(_dt.timezone.utc).date()
    scored = persist(scored_batch(Workspace(spark, folder)))
    cols = QUEUE_COLUMNS[:-1] + ("is_flagged", "reason")
    queue = rank_queue(scored, cols)
    queue.write.mode("errorifexists").parquet(f"{out_dir}/queue")
    written = spark.read.parquet(f"{out_dir}/queue")
    head = written.filter(F.col("rank") <= config.TOP_K).orderBy("rank").select(*QUEUE_COLUMNS)
    write_single_csv(head, f"{out_dir}/export", f"review_queue_{run_date.isoformat()}.csv")
    scored.unpersist()
    return written.select("rank", *cols)


def csv_sink(spark: SparkSession, folder: str, out_dir: str | None = None,
             run_date: _dt.date | None = None) -> DataFrame:
    """Export ranks 1-25 of the queue as one headered CSV named by run date; return those rows."""
    out_dir = out_dir or new_work_dir(spark, "csv_sink")
    run_date = run_date or _dt.datetime.now(_dt.timezone.utc).date()
    head = top_k(scored_batch(Workspace(spark, folder)), config.TOP_K).orderBy("rank").select(*QUEUE_COLUMNS)
    path = write_single_csv(head, out_dir, f"review_queue_{run_date.isoformat()}.csv")
    from ..sources.csv_io import read_queue_csv

    return read_queue_csv(spark, path)


def training_raw_scores(ws: Workspace, forest: Forest) -> DataFrame:
    """Raw scores of every training row under ``forest`` (features as the model was trained)."""
    return score(ws.training_features(), forest).select("invoice_id", "raw_score")


def iforest_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The exact (1 - contamination) quantile of training raw scores, newest model."""
    ws = Workspace(spark, folder)
    forest = ws.newest_forest()
    raw = persist(training_raw_scores(ws, forest))
    n = raw.count()
    t = exact_quantile(raw, "raw_score", 1.0 - forest.contamination)
    raw.unpersist()
    return spark.createDataFrame([(forest.version, n, t)], "model_version string, n_rows bigint, threshold double")


def iforest_threshold_approx(spark: SparkSession, folder: str) -> DataFrame:
    """A sketch-based (1 - contamination) quantile of training raw scores, for huge training sets."""
    ws = Workspace(spark, folder)
    forest = ws.newest_forest()
    raw = training_raw_scores(ws, forest)
    row = raw.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("raw_score", F.lit(1.0 - forest.contamination), 10_000).alias("t"),
    ).first()
    return spark.createDataFrame([(forest.version, row["n"], row["t"])], "model_version string, n_rows bigint, threshold double")


def predict_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Label stored feature vectors -1 (anomaly) or 1 with the nine-feature model."""
    forest = forest_from_tables(read_table(spark, folder, "model_versions"), read_table(spark, folder, "forest_nodes"),
                                n_features=len(config.FEATURES))
    vectors = read_table(spark, folder, "feature_log")
    scored = score(vectors, forest)
    return scored.select(
        "invoice_id",
        "event_timestamp",
        "anomaly_score",
        F.when(F.col("anomaly_score") > 0, F.lit(-1)).otherwise(F.lit(1)).alias("label"),
    )


def model_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None,
                    name: str = "invoice_anomaly") -> DataFrame:
    """Save the newest model with its lookups as a bundle of tables, reload it and score the batch.

    The bundle goes to ``out_dir/models/<name>/<UTC stamp>/``. Loading checks the
    stored feature list against the features the batch supplies.
    """
    from ..sources.model_store import load_bundle, save_bundle

    out_dir = out_dir or new_work_dir(spark, "model_roundtrip")
    ws = Workspace(spark, folder)
    forest = ws.newest_forest()
    path = save_bundle(forest, ws.lookups, out_dir, name)
    loaded, lookups = load_bundle(spark, path, expected_features=forest.feature_names)
    reloaded = Workspace(spark, folder)
    reloaded.__dict__["lookups"] = lookups
    feats = reloaded.scoring_features(loaded.feature_names)
    return score(feats, loaded).select("invoice_id", "anomaly_score")


def duplicate_review(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring invoices that repeat an earlier invoice of the same vendor and amount within 7 days,
    with their place in the review queue.

    The model has no feature for repeats, so this puts them in front of reviewers
    beside the score: each row names the earlier invoice, the days between the
    two, and the repeat's queue rank, anomaly score and reason codes.
    """
    from ..operators.backtest import detect_duplicates

    ws = Workspace(spark, folder)
    queue = rank_queue(scored_batch(ws))
    dups = detect_duplicates(ws.current).join(ws.scoring.select("invoice_id", "vendor"), "invoice_id")
    out = dups.join(queue.select("invoice_id", "rank", "anomaly_score", "reason"), "invoice_id")
    return out.select("invoice_id", "previous_invoice_id", "vendor", "amount_czk", "days_apart", "rank",
                      "anomaly_score", "reason").orderBy("rank")


def score_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """How much each feature adds to the anomaly score of every scoring invoice, under the newest model."""
    ws = Workspace(spark, folder)
    return attribute(ws.scoring_features(), ws.newest_forest())
