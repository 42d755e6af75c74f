"""Taking in supplier CSV files: delivery batches, a quarantine and a report, and the daily review of what arrived."""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators.backtest import repeats_among
from ..operators.current import CURRENT_COLUMNS, add_keys, current_invoices
from ..operators.delivery_files import FILE_COLUMNS, newest_lines, parse_deliveries
from ..operators.features import add_features
from ..operators.forest import score
from ..operators.review import QUEUE_COLUMNS, add_reasons, review_queue as rank_queue
from ..session import checkpoint, new_work_dir, persist
from ..sources.csv_io import write_single_csv
from ..sources.parts import write_parts
from ..sources.schemas import INVOICES
from ..sources.tables import read_table
from .common import Workspace

# The part of the stored current table that holds the merged deliveries; other parts are named by supplier file.
MERGED = 0


def _in_layout(rows: DataFrame) -> DataFrame:
    """Invoices of supplier files in the layout of ``invoices``; what a file doesn't tell stays null."""
    filled = {"ingested_at": F.current_timestamp()}
    return rows.select(*(F.col(f.name) if f.name in ("batch_id", *FILE_COLUMNS) else
                         filled.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in INVOICES.fields))


def _write_load(parsed: DataFrame, out_dir: str) -> None:
    """Write the tables ``deliveries``, ``quarantine`` and ``report`` of parsed lines below ``out_dir``."""
    good, bad = F.col("reason").isNull(), F.col("reason").isNotNull()
    _in_layout(parsed.where(good)).write.parquet(f"{out_dir}/deliveries")
    parsed.where(bad).select("batch_id", "reason", "bad_line").write.parquet(f"{out_dir}/quarantine")
    parsed.groupBy("batch_id").agg(F.count("*").alias("lines_read"), F.count_if(good).alias("lines_loaded"),
                                   F.count_if(bad).alias("lines_quarantined")).write.parquet(f"{out_dir}/report")


def supplier_csv_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Turn the lines of supplier CSV files into delivery batches, one for each file.

    Writes three tables below ``out_dir``: ``deliveries`` in the layout of ``invoices``,
    ``quarantine`` (batch, reason and the whole line) and ``report`` (lines read, loaded
    and quarantined for each file). Returns good and bad lines together.
    """
    out_dir = out_dir or new_work_dir(spark, "supplier_csv_load")
    parsed = persist(parse_deliveries(read_table(spark, folder, "csv_lines")))
    _write_load(parsed, out_dir)
    parsed.unpersist()
    loaded = spark.read.parquet(f"{out_dir}/deliveries").select("batch_id", *FILE_COLUMNS)
    quarantined = spark.read.parquet(f"{out_dir}/quarantine")
    return loaded.unionByName(quarantined, allowMissingColumns=True).select("batch_id", "reason", "bad_line", *FILE_COLUMNS)


def start_current_table(spark: SparkSession, folder: str, path: str) -> str:
    """The part of the current table ``path`` that holds the merged deliveries; merged only where it isn't stored yet."""
    part = f"{path}/file={MERGED}"
    try:
        spark.read.parquet(part)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        current_invoices(read_table(spark, folder, "invoices")).write.mode("overwrite").parquet(part)
    return part


def stored_invoices(spark: SparkSession, path: str) -> DataFrame:
    """The current table ``path``: merged deliveries, of which invoices in supplier files replace those with their id."""
    parts = spark.read.parquet(path)
    added = parts.where(F.col("file") != MERGED)
    rest = [c for c in CURRENT_COLUMNS if c != "invoice_id"]
    newest = added.groupBy("invoice_id").agg(F.max(F.struct("file", *rest)).alias("_v")).select("invoice_id", *(f"_v.{c}" for c in rest))
    merged = parts.where(F.col("file") == MERGED).join(added.select("invoice_id"), "invoice_id", "left_anti")
    return merged.select(*CURRENT_COLUMNS).unionByName(newest)


def new_files_review(spark: SparkSession, folder: str, state_dir: str | None = None, out_dir: str | None = None,
                     run_date: _dt.date | None = None) -> DataFrame:
    """Score the invoices of newly arrived supplier files and rank them for review, naming repeats.

    ``state_dir/current`` is the current table that lasts from run to run. The first run merges the
    deliveries into it; later ones start from what is stored. Each file adds a part with its invoices,
    which a rerun replaces. Lookups are fitted on the merged deliveries alone, so new files never
    change the features of others.

    ``out_dir`` belongs to one run. It gets the tables of ``supplier_csv_load``, the whole ``queue``
    and, in ``export``, its first 25 rows as a CSV file named by the run date.
    """
    state_dir = state_dir or new_work_dir(spark, "current_table")
    out_dir = out_dir or new_work_dir(spark, "new_files_review")
    run_date = run_date or _dt.datetime.now(_dt.timezone.utc).date()
    current = f"{state_dir}/current"
    ws = Workspace(spark, folder, current_path=start_current_table(spark, folder, current))

    parsed = persist(parse_deliveries(read_table(spark, folder, "csv_lines")))
    _write_load(parsed, out_dir)
    new = checkpoint(add_keys(_in_layout(newest_lines(parsed))).select(*CURRENT_COLUMNS))
    parsed.unpersist()

    scored = add_reasons(score(add_features(new, ws.lookups, ws.holidays, config.FEATURES), ws.newest_forest()))
    repeats = repeats_among(new, stored_invoices(spark, current)).select("invoice_id", "previous_invoice_id")
    columns = (*QUEUE_COLUMNS, "previous_invoice_id")
    rank_queue(scored.join(repeats, "invoice_id", "left"), columns).write.parquet(f"{out_dir}/queue")
    ws.release()
    queue = spark.read.parquet(f"{out_dir}/queue")
    head = queue.where(F.col("rank") <= config.TOP_K).orderBy("rank").select(*columns)
    write_single_csv(head, f"{out_dir}/export", f"review_queue_{run_date.isoformat()}.csv")
    write_parts(new.withColumn("file", F.col("batch_id")), current, ["file"])
    return queue
