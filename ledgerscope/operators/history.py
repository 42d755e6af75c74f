"""Vendor history: per-vendor profiles and, per invoice, the history of its vendor without it.

All statistics are exact and skew-safe: counts, maxima and dates are
map-side-combined aggregates; percentiles come from exact positions within the
vendor (``positions_within_group``), so no vendor is ever gathered into one task.
Leaving one invoice out changes each order statistic by at most one position,
so a few order statistics per vendor and the invoice's own position suffice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import flags
from .order_stats import positions_within_group

QUANTILES = {"amount_p10": 0.1, "amount_median": 0.5, "amount_p90": 0.9}

PROFILE_COLUMNS = (
    "vendor_key", "n", "amount_median", "amount_p10", "amount_p90", "amount_max", "typical_category",
    "typical_category_count", "missing_po_count", "weekend_count", "round_sum_count", "last_seen",
)
HISTORY_COLUMNS = ("invoice_id", "vendor_key", "n", "is_new_vendor") + PROFILE_COLUMNS[2:]


def _indicators(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("_mp", flags.missing_po("po_number"))
        .withColumn("_wk", F.coalesce(flags.is_weekend("issued_on"), F.lit(0)))
        .withColumn("_rs", flags.round_sum("amount_czk", rounded=False))
    )


def _group_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("vendor_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("amount_czk").alias("_m"),
        F.sum("_mp").cast("long").alias("_mp_n"),
        F.sum("_wk").cast("long").alias("_wk_n"),
        F.sum("_rs").cast("long").alias("_rs_n"),
    )


def _top_two(df: DataFrame, value: str, order: list[Column]) -> DataFrame:
    """Per vendor, the first two (value, count) rows of a small per-(vendor, value) count table."""
    counts = df.filter(F.col(value).isNotNull()).groupBy("vendor_key", value).agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy("vendor_key").orderBy(*order)
    ranked = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    return ranked.groupBy("vendor_key").agg(
        F.max(F.when(F.col("_r") == 1, F.col(value))).alias(f"_{value}1"),
        F.max(F.when(F.col("_r") == 1, F.col("_cnt"))).alias(f"_{value}1_n"),
        F.max(F.when(F.col("_r") == 2, F.col(value))).alias(f"_{value}2"),
        F.max(F.when(F.col("_r") == 2, F.col("_cnt"))).alias(f"_{value}2_n"),
    )


def _needed_ranks(m: Column, leave_one_out: bool) -> Column:
    """Full-list ranks that percentiles and the maximum may read, for a group of m amounts."""
    ranks = []
    bases = [m - 1] + ([m - 2] if leave_one_out else [])
    for q in QUANTILES.values():
        for b in bases:
            lo = F.floor(F.lit(q) * b).cast("long")
            ranks += [lo, lo + 1, lo + 2]
    ranks += [m - 1, m - 2]
    return F.array(*ranks)


def _order_stats(positioned: DataFrame, leave_one_out: bool) -> DataFrame:
    """Per vendor, a map from full-list rank to amount, for the few ranks ever needed."""
    hit = F.array_contains(_needed_ranks(F.col("_gn"), leave_one_out), F.col("_pos"))
    picked = positioned.filter(hit)
    return picked.groupBy("vendor_key").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("_pos"), F.col("amount_czk")))).alias("_ranks")
    )


def _interp(x, m: Column, q: float) -> Column:
    """Linear interpolation at position q*(m-1) of a list read through ``x(k)``."""
    pos = F.lit(q) * (m - 1)
    lo = F.floor(pos).cast("long")
    frac = pos - lo
    a = x(lo)
    b = F.when(frac > 0, x(lo + 1)).otherwise(a)
    return F.when(m > 0, a + frac * (b - a))


def vendor_profile(rows: DataFrame) -> DataFrame:
    """Exact per-vendor profile of ``rows`` (current invoices with vendor_key and category_key)."""
    rows = _indicators(rows)
    counts = rows.groupBy("vendor_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("amount_czk").alias("_gn"),
        F.max("amount_czk").alias("amount_max"),
        F.sum("_mp").cast("long").alias("missing_po_count"),
        F.sum("_wk").cast("long").alias("weekend_count"),
        F.sum("_rs").cast("long").alias("round_sum_count"),
        F.max("issued_on").alias("last_seen"),
    )
    cats = _top_two(rows, "category_key", [F.col("_cnt").desc(), F.col("category_key").asc()]).select(
        "vendor_key", F.col("_category_key1").alias("typical_category"),
        F.col("_category_key1_n").cast("long").alias("typical_category_count"),
    )
    amounts = rows.filter(F.col("amount_czk").isNotNull()).select("vendor_key", "amount_czk", "invoice_id")
    pos = positions_within_group(amounts, "vendor_key", "amount_czk", "invoice_id")
    stats = _order_stats(pos, leave_one_out=False)
    stats = stats.join(counts.select("vendor_key", "_gn"), "vendor_key")
    def x(k: Column) -> Column:
        return F.try_element_at(F.col("_ranks"), k)

    for name, q in QUANTILES.items():
        stats = stats.withColumn(name, _interp(x, F.col("_gn"), q))
    stats = stats.select("vendor_key", *QUANTILES)
    out = counts.join(stats, "vendor_key", "left").join(cats, "vendor_key", "left")
    return out.select(*PROFILE_COLUMNS)


def vendor_profile_approx(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``vendor_profile``, with percentiles from mergeable sketches (rank error <= m/accuracy)."""
    rows = _indicators(rows)
    qs = list(QUANTILES.values())
    counts = rows.groupBy("vendor_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("amount_czk").alias("amount_max"),
        F.sum("_mp").cast("long").alias("missing_po_count"),
        F.sum("_wk").cast("long").alias("weekend_count"),
        F.sum("_rs").cast("long").alias("round_sum_count"),
        F.max("issued_on").alias("last_seen"),
        F.percentile_approx("amount_czk", F.array(*[F.lit(q) for q in qs]), accuracy).alias("_pq"),
    )
    for i, name in enumerate(QUANTILES):
        counts = counts.withColumn(name, F.col("_pq")[i])
    cats = _top_two(rows, "category_key", [F.col("_cnt").desc(), F.col("category_key").asc()]).select(
        "vendor_key", F.col("_category_key1").alias("typical_category"),
        F.col("_category_key1_n").cast("long").alias("typical_category_count"),
    )
    return counts.join(cats, "vendor_key", "left").select(*PROFILE_COLUMNS)


def history_excluding(history: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query invoice, its vendor's statistics over ``history`` without the invoice itself.

    ``history`` are current invoices (all periods); ``queries`` is a subset of
    them (same invoice ids). The history of a query row is every history row
    with its vendor_key and another invoice_id.
    """
    history = _indicators(history)
    counts = _group_counts(history)
    cats = _top_two(history, "category_key", [F.col("_cnt").desc(), F.col("category_key").asc()])
    days = _top_two(history, "issued_on", [F.col("issued_on").desc()])
    amounts = history.filter(F.col("amount_czk").isNotNull()).select("vendor_key", "amount_czk", "invoice_id")
    pos = positions_within_group(amounts, "vendor_key", "amount_czk", "invoice_id")
    ranks = _order_stats(pos, leave_one_out=True)
    own = pos.select(F.col("invoice_id").alias("_qid"), F.col("_pos").alias("_own"))
    vendor = counts.join(cats, "vendor_key", "left").join(days, "vendor_key", "left").join(ranks, "vendor_key", "left")

    q = _indicators(queries).select("invoice_id", "vendor_key", "category_key", "issued_on", "amount_czk", "_mp", "_wk", "_rs")
    q = q.join(own, q["invoice_id"] == own["_qid"], "left").drop("_qid")
    q = q.join(vendor, "vendor_key", "left")

    n = F.col("_n") - 1
    m = F.col("_m") - F.when(F.col("amount_czk").isNotNull(), 1).otherwise(0)
    p = F.col("_own")

    def x(k: Column) -> Column:
        return F.when(p.isNull() | (k < p), F.try_element_at(F.col("_ranks"), k)).otherwise(
            F.try_element_at(F.col("_ranks"), k + 1)
        )

    cat1, c1 = F.col("_category_key1"), F.col("_category_key1_n")
    cat2, c2 = F.col("_category_key2"), F.col("_category_key2_n")
    own_is_top = F.col("category_key").isNotNull() & (F.col("category_key") == cat1)
    c1x = c1 - 1
    top_stays = cat2.isNull() | (c1x > c2) | ((c1x == c2) & (cat1 < cat2))
    typical = F.when(~own_is_top, cat1).when(top_stays & (c1x > 0), cat1).when(~top_stays, cat2)
    typical_n = F.when(~own_is_top, c1).when(top_stays & (c1x > 0), c1x).when(~top_stays, c2)
    d1, d1n, d2 = F.col("_issued_on1"), F.col("_issued_on1_n"), F.col("_issued_on2")
    last = F.when((F.col("issued_on") == d1) & (d1n == 1), d2).otherwise(d1)

    out = q.select(
        "invoice_id",
        "vendor_key",
        n.cast("long").alias("n"),
        (n == 0).alias("is_new_vendor"),
        *[_interp(x, m, qq).alias(name) for name, qq in QUANTILES.items()],
        F.when(m > 0, x(m - 1)).alias("amount_max"),
        typical.alias("typical_category"),
        typical_n.cast("long").alias("typical_category_count"),
        (F.col("_mp_n") - F.col("_mp")).cast("long").alias("missing_po_count"),
        (F.col("_wk_n") - F.col("_wk")).cast("long").alias("weekend_count"),
        (F.col("_rs_n") - F.col("_rs")).cast("long").alias("round_sum_count"),
        last.alias("last_seen"),
    )
    stats = [c for c in HISTORY_COLUMNS if c not in ("invoice_id", "vendor_key", "n", "is_new_vendor")]
    for c in stats:
        out = out.withColumn(c, F.when(~F.col("is_new_vendor"), F.col(c)))
    return out.select(*HISTORY_COLUMNS)
