"""Lookups fitted on training rows and frozen for scoring.

Each fit is one aggregation; each lookup is applied with a left join. How the vendor
table is joined is left to Spark, which knows its size once it is cached. The calendar
and the categories are short lists, checked against a row limit before they are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import persist


SHORT_LIST_ROWS = 10_000


def fit_vendor_frequency(train: DataFrame) -> DataFrame:
    """Training rows per vendor_key: ``vendor_key, n``."""
    return train.groupBy("vendor_key").agg(F.count(F.lit(1)).alias("n"))


def fit_category_stats(train: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of amount per category_key.

    Rows without category or amount take no part. A category with one row has
    no sample deviation and gets 1; a deviation of exactly 0 stays 0.
    """
    rows = train.filter(F.col("category_key").isNotNull() & F.col("amount_czk").isNotNull())
    return rows.groupBy(F.col("category_key").alias("category")).agg(
        F.avg("amount_czk").alias("mean"),
        F.coalesce(F.stddev_samp("amount_czk"), F.lit(1.0)).alias("std"),
    )


def fit_category_index(train: DataFrame) -> DataFrame:
    """Zero-based position of each distinct training category in code-point order.

    The distinct set is a small categorical domain, so numbering it in one
    window is bounded.
    """
    cats = train.select(F.col("category_key").alias("category")).filter(F.col("category").isNotNull()).distinct()
    return cats.withColumn("idx", (F.row_number().over(Window.orderBy("category")) - 1).cast("int"))


def short_list(lookup: DataFrame, limit: int = SHORT_LIST_ROWS) -> DataFrame:
    """The lookup marked for broadcasting, unless it turns out longer than such a list can be."""
    return F.broadcast(lookup) if lookup.limit(limit + 1).count() <= limit else lookup


@dataclass
class Lookups:
    """The three frozen lookups a feature build needs."""

    vendor_frequency: DataFrame  # vendor_key, n
    category_stats: DataFrame  # category, mean, std
    category_index: DataFrame  # category, idx

    @classmethod
    def fit(cls, train: DataFrame) -> "Lookups":
        """Fit all three lookups from the training rows, or one cached projection of them if they aren't cached.

        The lookups are cached and materialised here, as they stay frozen for
        scoring; the projection is released afterwards.
        """
        base = train if train.is_cached else persist(train.select("vendor_key", "category_key", "amount_czk"))
        out = cls(
            persist(fit_vendor_frequency(base)),
            persist(fit_category_stats(base)),
            persist(fit_category_index(base)),
        )
        for df in (out.vendor_frequency, out.category_stats, out.category_index):
            df.count()
        if base is not train:
            base.unpersist()
        return out

    def category_table(self) -> DataFrame:
        """Statistics and index in one table, so a batch needs one category join."""
        stats = self.category_stats.select(
            "category", F.col("mean").alias("_cat_mean"), F.col("std").alias("_cat_std")
        )
        index = self.category_index.select("category", F.col("idx").alias("_cat_idx"))
        return index.join(stats, "category", "full").withColumnRenamed("category", "_cat_key")


def apply_vendor_frequency(df: DataFrame, vendor_frequency: DataFrame) -> DataFrame:
    """Add ``vendor_frequency``: the training count of the vendor, 0 when unseen."""
    vf = vendor_frequency.select(F.col("vendor_key").alias("_vf_key"), F.col("n").alias("_vf_n"))
    joined = df.join(vf, df["vendor_key"] == vf["_vf_key"], "left")
    return joined.withColumn("vendor_frequency", F.coalesce(F.col("_vf_n"), F.lit(0)).cast("long")).drop(
        "_vf_key", "_vf_n"
    )


def apply_category(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``amount_zscore_in_category`` and ``category_idx`` from the category lookups.

    z = (amount - mean) / s with s = std, or 1 when std is 0 or null; z is null
    for a null or unseen category or a null amount. The index is -1 for null or
    unseen categories.
    """
    cat = lookups.category_table()
    joined = df.join(short_list(cat), df["category_key"] == cat["_cat_key"], "left")
    s = F.when(F.col("_cat_std").isNull() | (F.col("_cat_std") == 0), F.lit(1.0)).otherwise(F.col("_cat_std"))
    z = F.when(F.col("_cat_mean").isNotNull(), (F.col("amount_czk") - F.col("_cat_mean")) / s)
    return (
        joined.withColumn("amount_zscore_in_category", z)
        .withColumn("category_idx", F.coalesce(F.col("_cat_idx"), F.lit(-1)).cast("int"))
        .drop("_cat_key", "_cat_mean", "_cat_std", "_cat_idx")
    )


def apply_holidays(df: DataFrame, holidays: DataFrame, day: str = "issued_on") -> DataFrame:
    """Add ``is_holiday``: 1 when the day is in the calendar (listed once or more)."""
    days = holidays.select(F.col("day").alias("_hol_day")).filter(F.col("_hol_day").isNotNull()).distinct()
    days = days.withColumn("_hol", F.lit(1))
    joined = df.join(short_list(days), df[day] == days["_hol_day"], "left")
    return joined.withColumn("is_holiday", F.coalesce(F.col("_hol"), F.lit(0))).drop("_hol_day", "_hol")
