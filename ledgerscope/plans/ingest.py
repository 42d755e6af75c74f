"""Ingest jobs: stage raw deliveries, quarantine bad rows, keep the current table up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import vendor_key
from ..operators.batch_sizes import check_batch_sizes
from ..operators.current import current_invoices
from ..session import checkpoint, new_work_dir
from ..sources.parts import read_parts, write_parts
from ..sources.schemas import INVOICES
from ..sources.tables import read_table

MARKS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("arrived", T.LongType())])

# Why a delivered row cannot be staged, checked in this order.
RULE_NULL_AMOUNT = "amount_czk is null"
RULE_NULL_DUE = "due_on is null"


def failed_rule() -> F.Column:
    """The first validation rule a row fails, or null for a valid row."""
    return F.when(F.col("amount_czk").isNull(), F.lit(RULE_NULL_AMOUNT)).when(
        F.col("due_on").isNull(), F.lit(RULE_NULL_DUE)
    )


def ingest_stage(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stage every delivered row as the Parquet data set ``out_dir/staged`` and report how many were written.

    A rerun with the same ``out_dir`` writes the set anew. By default it goes to a new folder.
    """
    out_dir = out_dir or new_work_dir(spark, "ingest_stage")
    obs = Observation("staged")
    rows = read_table(spark, folder, "invoices").observe(obs, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("overwrite").parquet(f"{out_dir}/staged")
    return spark.createDataFrame([(obs.get["rows"],)], "rows_staged bigint")


def invoice_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate delivered rows, stage the valid ones, quarantine the rest, report per batch.

    One pass writes both outputs, partitioned by ``status``; the quarantine
    rows carry ``failed_rule``. The report counts what was written, per batch of
    ``load_batches``, and compares it with the row count the sender declared.
    """
    out_dir = out_dir or new_work_dir(spark, "invoice_ingest")
    rows = read_table(spark, folder, "invoices").withColumn("failed_rule", failed_rule())
    rows = rows.withColumn("status", F.when(F.col("failed_rule").isNull(), F.lit("staged")).otherwise(F.lit("quarantine")))
    rows.write.mode("errorifexists").partitionBy("status").parquet(f"{out_dir}/rows")
    schema = T.StructType(INVOICES.fields + [T.StructField("failed_rule", T.StringType()),
                                             T.StructField("status", T.StringType())])
    written = spark.read.schema(schema).parquet(f"{out_dir}/rows")
    counts = written.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("status") == "staged").alias("rows_valid"),
        F.count_if(F.col("status") == "quarantine").alias("rows_quarantined"),
    )
    batches = read_table(spark, folder, "load_batches")
    rep = batches.join(counts, "batch_id", "left")
    zero = F.lit(0).cast("long")
    rep = rep.select(
        "batch_id",
        "kind",
        F.coalesce("rows_read", zero).alias("rows_read"),
        F.coalesce("rows_valid", zero).alias("rows_valid"),
        F.coalesce("rows_quarantined", zero).alias("rows_quarantined"),
        "declared_rows",
    )
    return rep.withColumn("count_matches", F.col("declared_rows") == F.col("rows_read"))


def invoice_current(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge all delivered versions into the table ``out_dir/current``, one row per invoice_id.

    Running it again, or after a replayed batch, writes an equal table.
    """
    path = f"{out_dir or new_work_dir(spark, 'invoice_current')}/current"
    current_invoices(read_table(spark, folder, "invoices")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _pending_batches(invoices: DataFrame, marks: DataFrame) -> list[Row]:
    """Batches that arrived after the last mark, in order. One arrives with the last of its rows."""
    arrived = invoices.groupBy("batch_id").agg(F.unix_micros(F.max("ingested_at")).alias("arrived"))
    last = marks.agg(F.max(F.struct("arrived", "batch_id"))).first()[0]
    if last is not None:
        later, tied = F.col("arrived") > last["arrived"], F.col("arrived") == last["arrived"]
        arrived = arrived.where(later | (tied & (F.col("batch_id") > last["batch_id"])))
    return arrived.orderBy("arrived", "batch_id").collect()


def load_increment(spark: SparkSession, folder: str, state_dir: str, max_batches: int | None = None,
                   batches_per_commit: int | None = None) -> int:
    """Apply batches past the stored high-water mark in arrival order; return how many.

    Each batch is a part of the Parquet data set ``state_dir/deliveries``, and some are
    written at a time: a quarter of those pending, and at least 100, unless ``batches_per_commit``
    says otherwise, so that many batches don't mean as many reads of the deliveries. Once they
    are written, ``state_dir/marks`` gets a mark for each of them. A
    stop at any point loses nothing: the next run resumes after the last mark, and a batch
    written again replaces its own part.
    """
    invoices = read_table(spark, folder, "invoices")
    pending = _pending_batches(invoices, read_parts(spark, f"{state_dir}/marks", MARKS))[:max_batches]
    batches_per_commit = batches_per_commit or max(100, -(-len(pending) // 4))
    for start in range(0, len(pending), batches_per_commit):
        marks = spark.createDataFrame([(r["batch_id"], r["arrived"]) for r in pending[start:start + batches_per_commit]], MARKS)
        rows = invoices.join(F.broadcast(marks.select("batch_id")), "batch_id", "left_semi")
        write_parts(rows.withColumn("batch", F.col("batch_id")), f"{state_dir}/deliveries", ["batch"])
        marks.coalesce(1).write.mode("append").parquet(f"{state_dir}/marks")
    return len(pending)


def loaded_invoices(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current table of the batches loaded so far: the newest delivered row of every invoice."""
    return current_invoices(read_parts(spark, f"{state_dir}/deliveries", INVOICES))


def invoice_incremental_load(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Keep the current table up to date from batches past the high-water mark.

    Runs twice, stopping after half of the batches the first time, to show
    that a resumed load ends where a single full run would.
    """
    state_dir = state_dir or new_work_dir(spark, "invoice_incremental_load")
    n_batches = read_table(spark, folder, "invoices").select("batch_id").distinct().count()
    load_increment(spark, folder, state_dir, max_batches=max(1, n_batches // 2))
    load_increment(spark, folder, state_dir)
    return loaded_invoices(spark, state_dir)


def batch_size_check(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hold back delivery batches that seem to have arrived cut off, and stage the others.

    ``out_dir/rows`` gets the rows of every batch, with those of held batches in the part
    ``status=held``, apart from ``status=staged``.
    """
    out_dir = out_dir or new_work_dir(spark, "batch_size_check")
    invoices = read_table(spark, folder, "invoices")
    checked = checkpoint(check_batch_sizes(read_table(spark, folder, "load_batches"), read_table(spark, folder, "batch_senders"), invoices))
    status = F.when(F.col("hold_reason").isNull(), "staged").otherwise("held")
    rows = invoices.join(checked.select("batch_id", status.alias("status")), "batch_id")
    write_parts(rows.select(*INVOICES.names, "status"), f"{out_dir}/rows", ["status"])
    return checked


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, distinct ids, distinct raw vendor strings, distinct vendor keys, null amounts."""
    inv = read_table(spark, folder, "invoices")
    # one distinct count per aggregation: several in one would multiply every row
    rows = inv.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("invoice_id").alias("n_invoice_ids"),
        F.count_if(F.col("amount_czk").isNull()).alias("n_null_amount"),
    )
    names = inv.select("vendor").distinct().withColumn("_vk", vendor_key("vendor"))
    spellings = names.groupBy("_vk").agg(F.count("vendor").alias("n"))
    vendors = spellings.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_vendors_raw"), F.count("_vk").alias("n_vendor_keys"))
    return rows.join(F.broadcast(vendors)).select("n_rows", "n_invoice_ids", "n_vendors_raw", "n_vendor_keys", "n_null_amount")
