"""Score invoices as they arrive: per invoice the latest version's score, flag and reasons."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..operators.current import add_keys, latest_versions
from ..operators.features import add_features
from ..operators.forest import Forest, collect_forest, score
from ..operators.lookups import Lookups
from ..operators.review import add_flag, add_reasons
from ..plans.common import Workspace
from ..session import new_work_dir
from ..sources.parts import read_parts
from ..sources.tables import stream_table
from .feature_stream import write_micro_batch

STATE = T.StructType([T.StructField("invoice_id", T.StringType()), T.StructField("ingested_at", T.TimestampType()),
                      T.StructField("batch_id", T.LongType()), T.StructField("issued_on", T.DateType()),
                      T.StructField("anomaly_score", T.DoubleType()), T.StructField("is_flagged", T.IntegerType()),
                      T.StructField("reason", T.StringType())])
STATE_COLUMNS = STATE.names


def score_rows(rows: DataFrame, lookups: Lookups, holidays: DataFrame, forest: Forest, packed: dict) -> DataFrame:
    """Latest version per invoice_id in ``rows``, scored with fixed lookups and model."""
    cur = add_keys(latest_versions(rows))
    feats = add_features(cur, lookups, holidays, config.FEATURES)
    return add_reasons(add_flag(score(feats, forest, packed))).select(*STATE_COLUMNS)


def latest_scores(rows: DataFrame) -> DataFrame:
    """Per invoice the result of its latest version."""
    rest = [c for c in STATE_COLUMNS if c not in ("invoice_id", "ingested_at", "batch_id")]
    best = rows.groupBy("invoice_id").agg(F.max(F.struct("ingested_at", "batch_id", *rest)).alias("_v"))
    return best.select("invoice_id", "_v.*").select(*STATE_COLUMNS)


def invoice_stream_scoring(spark: SparkSession, folder: str, state_dir: str | None = None,
                           max_files: int | None = None, split: _dt.date = config.SPLIT_DATE) -> DataFrame:
    """Stream the invoices through the newest model; return scores of scoring-period invoices.

    Lookups are fitted once on the training rows of the current table and held
    fixed; the model is the newest stored one. Progress is checkpointed in
    ``state_dir/checkpoint``. Results are kept in ``state_dir/scores``, one part per micro-batch.
    Per invoice the version with the latest (ingested_at, batch_id) wins, so a correction
    replaces the earlier result.
    """
    state_dir = state_dir or new_work_dir(spark, "invoice_stream_scoring")
    ws = Workspace(spark, folder, split)
    lookups = ws.lookups
    holidays = ws.holidays.persist()
    forest = ws.newest_forest()
    packed = collect_forest(forest)
    path = f"{state_dir}/scores"

    def store(batch: DataFrame, epoch_id: int) -> None:
        write_micro_batch(score_rows(batch, lookups, holidays, forest, packed), path, epoch_id)

    query = (
        stream_table(spark, folder, "invoices", max_files)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    res = latest_scores(read_parts(spark, path, STATE))
    return res.filter(F.col("issued_on") >= F.lit(split)).select("invoice_id", "anomaly_score", "is_flagged", "reason")
