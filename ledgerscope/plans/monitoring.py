"""Watching approvers, vendors and models over time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.flags import missing_po
from ..functions.reasons import CODES, COMBINED_SIGNALS, split_reasons
from ..operators.digit_test import DIGITS, even_digits_p
from ..operators.drift import distribution_distance
from ..operators.feature_store import stored_features_known_at
from ..operators.forest import forest_from_tables, score
from ..operators.invoice_runs import split_bills
from ..operators.lookups import Lookups, fit_category_index
from ..operators.monthly_lookups import category_stats_by_month, vendor_counts_by_month, version_changes
from ..operators.order_stats import group_quantiles
from ..operators.review import add_flag, add_reasons, review_queue
from ..operators.rings import suspicion
from ..operators.similar_names import similar_names
from ..session import checkpoint, new_work_dir, persist, ship_code
from ..sources.parts import write_parts
from ..sources.tables import read_table
from .common import Workspace
from .scoring import scored_batch


def _month(day: str) -> F.Column:
    return F.trunc(day, "month")


def approver_review_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per approver and month, how many invoices were approved and flagged, and where they stand in the queue.

    Shows approvers who sign off unusual invoices: their ranks are low and many are flagged.
    """
    scored = scored_batch(Workspace(spark, folder))
    queue = persist(review_queue(scored, ("invoice_id", "approver", "issued_on", "anomaly_score", "is_flagged"))
                    .withColumn("month", _month("issued_on")))
    key = ["approver", "month"]
    counts = queue.groupBy(*key).agg(F.count("*").alias("n_invoices"), F.sum("is_flagged").alias("n_flagged"),
                                     F.min("rank").alias("rank_best"))
    ranks = group_quantiles(queue, key, "rank", "invoice_id", {"rank_p10": 0.1, "rank_median": 0.5, "rank_p90": 0.9})
    return counts.join(ranks, key).select(
        *key, "n_invoices", "n_flagged", (F.col("n_flagged") / F.col("n_invoices")).alias("flagged_share"), "rank_best",
        "rank_p10", "rank_median", "rank_p90")


def vendor_amount_drift(spark: SparkSession, folder: str, most_invoices: int = 200_000) -> DataFrame:
    """Per vendor and month, the median amount against that of the twelve months before.

    A jump is a median at least twice, or at most half, what was usual for the vendor. The amounts
    of a vendor are gathered by month, unless it has more than ``most_invoices``.
    """
    invoices = persist(Workspace(spark, folder).merged.where("amount_czk is not null").select(
        "vendor_key", "invoice_id", "amount_czk", _month("issued_on").alias("month")))
    sizes = invoices.groupBy("vendor_key").agg(F.count("*").alias("size"))
    large = checkpoint(sizes.where(F.col("size") > most_invoices).select("vendor_key"))
    if large.isEmpty():
        medians = _gathered_medians(invoices)
    else:
        medians = _gathered_medians(invoices.join(large, "vendor_key", "left_anti")).unionByName(
            _spread_medians(invoices.join(large, "vendor_key", "left_semi")))
    times = F.when(F.col("trailing_median") > 0, F.col("amount_median") / F.col("trailing_median"))
    return medians.withColumn("times_trailing", times).select(
        "vendor_key", "month", "n", "amount_median", "trailing_n", "trailing_median", "times_trailing",
        F.coalesce((times >= 2) | (times <= 0.5), F.lit(False)).alias("is_jump"))


def _gathered_medians(invoices: DataFrame) -> DataFrame:
    """Medians per vendor and month, and of the twelve months before, for vendors whose amounts fit one task."""
    number = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy("vendor_key").orderBy("at").rangeBetween(-12, -1)
    amounts = invoices.groupBy("vendor_key", "month").agg(F.collect_list("amount_czk").alias("own")).withColumn("at", number)
    both = amounts.withColumn("earlier", F.flatten(F.collect_list("own").over(before))).select(
        "vendor_key", "month", F.array_sort("own").alias("own"), F.array_sort("earlier").alias("earlier"))

    def median(values: str) -> F.Column:
        n = F.size(values)
        return 0.5 * F.get(values, F.floor((n - 1) / 2).cast("int")) + 0.5 * F.get(values, F.floor(n / 2).cast("int"))

    return both.select("vendor_key", "month", F.size("own").cast("long").alias("n"), median("own").alias("amount_median"),
                       F.size("earlier").cast("long").alias("trailing_n"), median("earlier").alias("trailing_median"))


def _spread_medians(invoices: DataFrame) -> DataFrame:
    """The same for vendors of any size: every invoice is counted for the twelve months after its own."""
    key = ["vendor_key", "month"]
    own = persist(invoices.groupBy(*key).agg(F.count("*").alias("n")))
    medians = group_quantiles(invoices, key, "amount_czk", "invoice_id", {"amount_median": 0.5})
    after = F.explode(F.sequence(F.add_months("month", 1), F.add_months("month", 12), F.expr("interval 1 month")))
    earlier = persist(invoices.select("vendor_key", "invoice_id", "amount_czk", after.alias("month"))
                      .join(own.select(*key), key, "left_semi"))
    trailing = earlier.groupBy(*key).agg(F.count("*").alias("trailing_n")).join(
        group_quantiles(earlier, key, "amount_czk", "invoice_id", {"trailing_median": 0.5}), key)
    return own.join(medians, key).join(trailing, key, "left").fillna(0, "trailing_n")


def model_rollout_diff(spark: SparkSession, folder: str) -> DataFrame:
    """How the newest model changes each invoice's score and queue place against the model before it."""
    ws = Workspace(spark, folder)
    newest = ws.table("model_versions").orderBy(F.desc("created_at"), F.desc("model_version")).limit(2).collect()

    def ranked(version: str, name: str) -> DataFrame:
        forest = forest_from_tables(ws.table("model_versions"), ws.table("forest_nodes"), version)
        scored = score(ws.scoring_features(forest.feature_names), forest).select("invoice_id", "anomaly_score")
        return review_queue(scored, ("invoice_id", "anomaly_score")).select(
            "invoice_id", F.col("anomaly_score").alias(f"{name}_score"), F.col("rank").alias(f"{name}_rank"))

    both = ranked(newest[0]["model_version"], "new")
    if len(newest) > 1:
        both = both.join(ranked(newest[1]["model_version"], "old"), "invoice_id")
    else:
        both = both.withColumns({"old_score": F.lit(None).cast("double"), "old_rank": F.lit(None).cast("int")})
    now, then = F.col("new_rank") <= config.TOP_K, F.col("old_rank") <= config.TOP_K
    return both.select("invoice_id", "old_score", "new_score", "old_rank", "new_rank",
                       (F.col("old_rank") - F.col("new_rank")).alias("rank_change"),
                       F.when(now & ~then, "enters").when(then & ~now, "leaves").alias("queue_change"))


def decision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For each asked invoice and moment, the stored features and model then in force, and the model's answer."""
    found = persist(stored_features_known_at(read_table(spark, folder, "feature_requests"),
                                             read_table(spark, folder, "feature_log")))
    versions = read_table(spark, folder, "model_versions")
    starts = versions.select("model_version", F.unix_micros("created_at").alias("start")).orderBy("start", "model_version")
    models = [(r["model_version"], r["start"]) for r in starts.collect()]
    in_force = F.lit(None).cast("string")
    for name, start in models:  # each takes over from the one before
        in_force = F.when(F.unix_micros("request_ts") >= start, F.lit(name)).otherwise(in_force)
    asked = found.withColumn("model_version", in_force)
    answerable = F.col("event_timestamp").isNotNull() & F.col("model_version").isNotNull()
    columns = ["request_id", "invoice_id", "request_ts", "event_timestamp", "model_version"]
    nothing = {"raw_score": F.lit(None).cast("double"), "anomaly_score": F.lit(None).cast("double"),
               "is_flagged": F.lit(None).cast("int")}
    out = asked.where(~answerable).select(*columns).withColumns(nothing)
    for name, _ in models:
        forest = forest_from_tables(versions, read_table(spark, folder, "forest_nodes"), name)
        scored = add_flag(score(asked.where(answerable & (F.col("model_version") == name)), forest))
        out = out.unionByName(scored.select(*columns, *nothing))
    return out


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per scoring month and feature, how far its values have moved from those the model was trained on."""
    ws = Workspace(spark, folder)
    months = ws.scoring_features().withColumn("month", _month("issued_on"))
    return distribution_distance(ws.training_features(), months, "month", config.FEATURES)


def vendor_aliases(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    """Vendors whose names differ by a typing error or two, with their invoices and first days."""
    vendors = checkpoint(Workspace(spark, folder).merged.groupBy("vendor_key").agg(
        F.count("*").alias("n_invoices"), F.min("issued_on").alias("first_issued_on")))
    others = vendors.select(*(F.col(c).alias(f"other_{c}") for c in vendors.columns))
    pairs = similar_names(vendors.select("vendor_key"), max_edits).select(
        F.col("a").alias("vendor_key"), F.col("b").alias("other_vendor_key"), "edits")
    return pairs.join(vendors, "vendor_key").join(others, "other_vendor_key").select(
        "vendor_key", "other_vendor_key", "edits", "n_invoices", "other_n_invoices", "first_issued_on", "other_first_issued_on")


def split_invoices(spark: SparkSession, folder: str, limit: float = config.HIGH_AMOUNT) -> DataFrame:
    """Invoices without a purchase order that a vendor may have split to stay under the amount that needs one."""
    return split_bills(Workspace(spark, folder).merged.where(missing_po() == 1), limit)


def vendor_digit_test(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor, whether the last digits of its whole amounts are spread as evenly as genuine ones."""
    ship_code(spark)
    amounts = Workspace(spark, folder).merged.where("amount_czk > 0")
    digits = amounts.groupBy("vendor_key", (F.floor("amount_czk") % DIGITS).alias("digit")).agg(F.count("*").alias("n"))
    counts = digits.groupBy("vendor_key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    return counts.select("vendor_key", "n", (F.lit(DIGITS) * F.col("squares") / F.col("n") - F.col("n")).alias("chi_square"),
                         even_digits_p(F.col("n"), F.col("squares")).alias("p_value"))


def reason_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Per reason code, how many invoices it puts forward and how many of them reviewers confirmed."""
    rows = add_reasons(Workspace(spark, folder).scoring_features()).select("is_anomaly", split_reasons("reason").alias("codes"))
    confirmed = F.col("is_anomaly") == 1
    found = rows.select("is_anomaly", (F.size("codes") == 1).alias("alone"), F.explode("codes").alias("code")).groupBy("code").agg(
        F.count("*").alias("n_invoices"), F.count("is_anomaly").alias("n_reviewed"), F.count_if(confirmed).alias("n_confirmed"),
        F.count_if(confirmed & F.col("alone")).alias("n_confirmed_alone"))
    codes = spark.createDataFrame([(c,) for c in (*CODES, COMBINED_SIGNALS)], "code string")
    total = F.broadcast(rows.agg(F.count_if(confirmed).alias("total")))
    counted = codes.join(found, "code", "left").fillna(0).join(total)
    return counted.select("code", "n_invoices", "n_reviewed", "n_confirmed", "n_confirmed_alone",
                          (F.col("n_confirmed") / F.nullif("n_reviewed", F.lit(0))).alias("confirmed_share"),
                          (F.col("n_confirmed") / F.nullif("total", F.lit(0))).alias("found_share"))


def missing_recurring(spark: SparkSession, folder: str, months: int = 6) -> DataFrame:
    """Bills that failed to arrive: a vendor that billed a cost centre for ``months`` months in a row, then skipped one."""
    invoices = persist(Workspace(spark, folder).merged.select("invoice_id", "vendor_key", "cost_center", "issued_on", "amount_czk"))
    key = ["vendor_key", "cost_center"]
    number = (F.year("issued_on") * 12 + F.month("issued_on")).alias("at")
    by_month = invoices.where("cost_center is not null").groupBy(*key, number).agg(
        F.count("*").alias("n"), F.max("issued_on").alias("last_issued_on"))
    latest = invoices.agg(F.max(number)).first()[0]
    series = Window.partitionBy(*key).orderBy("at")
    before = series.rangeBetween(1 - months, 0)
    gaps = by_month.select(*key, "at", "last_issued_on", F.lead("at").over(series).alias("next"), F.count("*").over(before).alias("billed"),
                           F.sum("n").over(before).alias("n_invoices"))
    skipped = gaps.where((F.col("billed") == months) & (F.coalesce("next", F.lit(latest)) > F.col("at") + 1) & (F.col("at") + 1 < latest))
    found = checkpoint(skipped.select(*key, F.add_months(F.trunc("last_issued_on", "month"), 1).alias("month"), "last_issued_on", "n_invoices"))
    own = invoices.where("amount_czk is not null").join(found.select(*key, "month"), key).where(
        (F.col("issued_on") < F.col("month")) & (F.col("issued_on") >= F.add_months("month", -months)))
    usual = group_quantiles(own, [*key, "month"], "amount_czk", "invoice_id", {"usual_amount": 0.5})
    invoices.unpersist()
    return found.join(usual, [*key, "month"], "left")


def lookup_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Category statistics at every month end as deliveries came in, each month stored as a version for scoring.

    ``out_dir`` holds the tables ``category_stats`` and ``vendor_frequency``, one part per month.
    """
    out_dir = out_dir or new_work_dir(spark, "lookup_refresh")
    changes = persist(version_changes(read_table(spark, folder, "invoices")))
    for name, rows in (("category_stats", category_stats_by_month(changes)), ("vendor_frequency", vendor_counts_by_month(changes))):
        write_parts(rows, f"{out_dir}/{name}", ["month"])
    changes.unpersist()
    return spark.read.parquet(f"{out_dir}/category_stats").select("month", "category", "n", "mean", "std")


def lookups_of_month(spark: SparkSession, out_dir: str, month: _dt.date) -> Lookups:
    """The lookups that ``lookup_refresh`` stored for a month, as features use them."""
    stats, vendors = (spark.read.parquet(f"{out_dir}/{name}").where(F.col("month") == F.lit(month)).drop("month")
                      for name in ("category_stats", "vendor_frequency"))
    return Lookups(vendors, stats.select("category", "mean", "std"), fit_category_index(stats.withColumnRenamed("category", "category_key")))


def approver_rings(spark: SparkSession, folder: str) -> DataFrame:
    """How closely shared approvals tie each approver and vendor to confirmed anomalies, beyond their size."""
    return suspicion(Workspace(spark, folder).merged)
