"""Keyed feature snapshots, serving lookups, parity checks and point-in-time joins."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from .order_stats import last_of_earlier_days

FEATURE_TYPES_SERVED = {
    "log_amount": "float",
    "amount_zscore_in_category": "float",
}

LOG_COLUMNS = ("invoice_id", "event_timestamp", "created_at") + config.FEATURES


def latest_per_key(log: DataFrame, key: str = "invoice_id", columns: Sequence[str] = LOG_COLUMNS) -> DataFrame:
    """Per key, the row with the greatest event_timestamp, ties by greatest created_at.

    One aggregation (the maximum of a struct led by the two times), combined
    map-side, so exact repeats and hot keys collapse before the shuffle. Values,
    NaN included, are copied unchanged.
    """
    rest = [c for c in columns if c not in (key, "event_timestamp", "created_at")]
    best = F.max(F.struct("event_timestamp", "created_at", *rest)).alias("_v")
    return log.groupBy(key).agg(best).select(key, *[F.col(f"_v.{c}").alias(c) for c in columns if c != key])


def serve(features: DataFrame, names: Sequence[str] = config.FEATURES) -> DataFrame:
    """Cast features to serving types: two floats (NaN kept), the rest int truncated (NaN gives null)."""
    out = features
    for n in names:
        if FEATURE_TYPES_SERVED.get(n) == "float":
            out = out.withColumn(n, F.col(n).cast("float"))
        else:
            x = F.col(n)
            out = out.withColumn(n, F.when(F.isnan(x), F.lit(None)).otherwise(x).try_cast("int"))
    return out


def lookup(requests: DataFrame, snapshot: DataFrame, names: Sequence[str] = config.FEATURES) -> DataFrame:
    """One row per request with the snapshot features of its key (all null when unknown)."""
    snap = snapshot.select(F.col("invoice_id").alias("_key"), *names)
    joined = requests.join(snap, requests["invoice_id"] == snap["_key"], "left").drop("_key")
    return serve(joined.select("request_id", "invoice_id", *names), names)


def _same(a: F.Column, b: F.Column, digits: int = 4) -> F.Column:
    """Equal after half-even rounding to ``digits``; NaN counts as null; two nulls match."""
    a = F.when(F.isnan(a), F.lit(None)).otherwise(a)
    b = F.when(F.isnan(b), F.lit(None)).otherwise(b)
    return F.bround(a, digits).eqNullSafe(F.bround(b, digits))


def parity(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare stored and recomputed log_amount, z-score and vendor_frequency per shared key."""
    s = stored.select("invoice_id", *[F.col(c).alias(f"s_{c}") for c in ("log_amount", "amount_zscore_in_category", "vendor_frequency")])
    r = recomputed.select("invoice_id", *[F.col(c).alias(f"r_{c}") for c in ("log_amount", "amount_zscore_in_category", "vendor_frequency")])
    j = s.join(r, "invoice_id")
    out = j.select(
        "invoice_id",
        _same(F.col("s_log_amount"), F.col("r_log_amount")).alias("log_amount_match"),
        _same(F.col("s_amount_zscore_in_category"), F.col("r_amount_zscore_in_category")).alias("zscore_match"),
        _same(F.col("s_vendor_frequency"), F.col("r_vendor_frequency")).alias("vendor_frequency_match"),
    )
    return out.withColumn("all_match", F.col("log_amount_match") & F.col("zscore_match") & F.col("vendor_frequency_match"))


def point_in_time(requests: DataFrame, log: DataFrame, ttl_days: int = config.FEATURE_TTL_DAYS,
                  names: Sequence[str] = config.FEATURES) -> DataFrame:
    """For each request, the latest version at or before its time and at most ``ttl_days`` old.

    An as-of join without pairing requests with versions: requests and
    versions are put in one table, ordered by time within each key and day, and
    each request takes the last version before it. A request with nothing earlier
    on its own day takes the last version of an earlier day. So a key with many
    requests spreads over many tasks. Equal times count as "at or
    before"; among versions with equal event time the greatest created_at wins, then
    the greatest values in column order.
    """
    span = int(ttl_days) * 86400

    val = F.struct("event_timestamp", "created_at", *names)
    versions = log.select(
        "invoice_id",
        F.col("event_timestamp").alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("request_id"),
        F.lit(None).cast("timestamp").alias("request_ts"),
        val.alias("_v"),
    )
    reqs = requests.select(
        "invoice_id",
        F.col("request_ts").alias("_t"),
        F.lit(1).alias("_kind"),
        "request_id",
        "request_ts",
        F.lit(None).cast(versions.schema["_v"].dataType).alias("_v"),
    )
    both = versions.unionByName(reqs).withColumn("_p", F.floor(F.unix_seconds("_t") / 86400).cast("long"))
    w = Window.partitionBy("invoice_id", "_p").orderBy("_t", "_kind", "_v").rowsBetween(Window.unboundedPreceding, 0)
    asof = both.withColumn("_best", F.last("_v", ignorenulls=True).over(w)).filter(F.col("_kind") == 1)
    asof = asof.join(last_of_earlier_days(both, ["invoice_id"], "_p", F.col("_v")), ["invoice_id", "_p"])
    best = F.coalesce(F.col("_best"), F.col("_prev"))
    # days of 24 hours, so that no change of the clocks moves the limit
    fresh = F.unix_micros(best.event_timestamp) >= F.unix_micros("request_ts") - F.lit(span * 1_000_000)
    chosen = F.when(fresh, best)
    out = asof.withColumn("_ch", chosen)
    return out.select(
        "request_id",
        "invoice_id",
        "request_ts",
        F.col("_ch.event_timestamp").alias("event_timestamp"),
        *[F.col(f"_ch.{n}").alias(n) for n in names],
    )


def stored_features_known_at(requests: DataFrame, log: DataFrame, ttl_days: int = config.FEATURE_TTL_DAYS,
                             names: Sequence[str] = config.FEATURES) -> DataFrame:
    """For each request, the latest feature version that was stored by then and was at most ``ttl_days`` old.

    Unlike ``point_in_time``, versions written after the request don't count, even if they
    describe an earlier time. That is no order on one time line, so requests meet the
    versions of their invoice. An invoice has a few; exact repeats are dropped first.
    """
    values = F.struct("event_timestamp", "created_at", *names)
    versions = log.select("invoice_id", values.alias("_v")).distinct()
    event, asked = F.unix_micros("_v.event_timestamp"), F.unix_micros("request_ts")
    known = ((event <= asked) & (F.unix_micros("_v.created_at") <= asked)
             & (event >= asked - F.lit(int(ttl_days) * 86_400_000_000)))
    best = requests.join(versions, "invoice_id").where(known).groupBy("request_id").agg(F.max("_v").alias("_best"))
    return requests.join(best, "request_id", "left").select(
        "request_id", "invoice_id", "request_ts", F.col("_best.event_timestamp").alias("event_timestamp"),
        *[F.col(f"_best.{n}").alias(n) for n in names])
