"""Declared schemas of every table the jobs read. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

from .. import config

INVOICE_COLUMNS = (
    "invoice_id",
    "vendor",
    "category",
    "amount_czk",
    "issued_on",
    "due_on",
    "po_number",
    "cost_center",
    "approver",
    "is_anomaly",
    "anomaly_type",
)

# An invoice file as a supplier export delivers it.
INVOICE_FILE = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount_czk", T.DoubleType()),
        T.StructField("issued_on", T.DateType()),
        T.StructField("due_on", T.DateType()),
        T.StructField("po_number", T.StringType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("approver", T.StringType()),
        T.StructField("is_anomaly", T.IntegerType()),
        T.StructField("anomaly_type", T.StringType()),
    ]
)

# Delivered invoice lines, with the batch that delivered them.
INVOICES = T.StructType(
    INVOICE_FILE.fields
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

LOAD_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_uri", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

BATCH_SENDERS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("sender", T.StringType())])

HOLIDAYS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

FEATURE_FIELDS = [T.StructField(name, T.DoubleType()) for name in config.FEATURES]

# A stored feature table: key, event time, when the row was written, nine doubles.
FEATURE_LOG = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
    ]
    + FEATURE_FIELDS
)

FEATURE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("request_ts", T.TimestampType()),
    ]
)

CHAT_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
    ]
)

MODEL_VERSIONS = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("scaler_mean", T.ArrayType(T.DoubleType())),
        T.StructField("scaler_std", T.ArrayType(T.DoubleType())),
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("max_samples", T.IntegerType()),
        T.StructField("contamination", T.DoubleType()),
        T.StructField("score_offset", T.DoubleType()),
    ]
)

TREE_NODES = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("feature_idx", T.IntegerType()),
        T.StructField("split_value", T.DoubleType()),
        T.StructField("left_id", T.IntegerType()),
        T.StructField("right_id", T.IntegerType()),
        T.StructField("leaf_size", T.IntegerType()),
    ]
)

FOREST_NODES = T.StructType(
    [T.StructField("model_version", T.StringType())] + TREE_NODES.fields
)

# Lines of supplier CSV files as they arrived; line 1 of a file is its header.
CSV_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "csv_lines": CSV_LINES,
    "invoices": INVOICES,
    "load_batches": LOAD_BATCHES,
    "batch_senders": BATCH_SENDERS,
    "holidays": HOLIDAYS,
    "feature_log": FEATURE_LOG,
    "feature_requests": FEATURE_REQUESTS,
    "chat_replies": CHAT_REPLIES,
    "model_versions": MODEL_VERSIONS,
    "forest_nodes": FOREST_NODES,
}
