"""Lookups as they stood at every month end, kept up to date from what each month changed.

A delivered version of an invoice counts from the month it came in until the month in which
a newer one replaced it. So each month adds new versions to the totals and withdraws
replaced ones, and nothing is fitted from scratch.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import category_key, vendor_key

_AMOUNT = "decimal(16,4)"


def version_changes(invoices: DataFrame) -> DataFrame:
    """Delivered versions with the ``month`` they came in and ``sign`` 1, and again with -1 where they were replaced."""
    columns = ["vendor", "category", "amount_czk"]
    month = F.trunc("ingested_at", "month")
    last = invoices.groupBy("invoice_id", month.alias("month")).agg(
        F.max(F.struct("ingested_at", "batch_id", *columns)).alias("v"))
    later = F.lead("month").over(Window.partitionBy("invoice_id").orderBy("month"))
    versions = last.select("month", later.alias("replaced"), *(f"v.{c}" for c in columns))
    changes = F.array(F.struct(F.col("month"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("sign")))
    keyed = versions.select(F.explode(changes).alias("c"), vendor_key("vendor").alias("vendor_key"),
                            category_key("category").alias("category"), "amount_czk")
    return keyed.select("c.*", "vendor_key", "category", "amount_czk").where("month is not null")


def totals_by_month(changes: DataFrame, key: str, sums: dict[str, Column]) -> DataFrame:
    """Running ``sums`` of signed changes for every ``key`` and month from its first to the last of all changes."""
    by_month = changes.where(F.col(key).isNotNull()).groupBy(key, "month").agg(*(F.sum(c).alias(n) for n, c in sums.items()))
    last = changes.agg(F.max("month")).first()[0]
    grid = by_month.groupBy(key).agg(F.min("month").alias("first")).select(
        key, F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month"))
    upto = Window.partitionBy(key).orderBy("month")
    return grid.join(by_month, [key, "month"], "left").select(
        "month", key, *(F.sum(F.coalesce(n, F.lit(0))).over(upto).alias(n) for n in sums))


def deviation(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation from exact sums; 1 for a single value."""

    @F.pandas_udf("double")
    def udf(n: pd.Series, total: pd.Series, squares: pd.Series) -> pd.Series:
        return pd.Series([float((Fraction(q) - Fraction(t) ** 2 / int(k)) / (int(k) - 1)) ** 0.5 if k > 1 else 1.0
                          for k, t, q in zip(n, total, squares)], dtype=float)

    return udf(n, total, squares)


def category_stats_by_month(changes: DataFrame) -> DataFrame:
    """``month``, ``category``, ``n``, ``mean`` and ``std`` of the amounts known at each month end."""
    amount, sign = F.col("amount_czk").cast(_AMOUNT), F.col("sign")
    sums = {"n": F.when(amount.isNotNull(), sign).otherwise(0), "total": amount * sign, "squares": amount * amount * sign}
    totals = totals_by_month(changes, "category", sums).where("n > 0")
    return totals.select("month", "category", F.col("n").cast("long").alias("n"), (F.col("total").cast("double") / F.col("n")).alias("mean"),
                         deviation(F.col("n"), F.col("total"), F.col("squares")).alias("std"))


def vendor_counts_by_month(changes: DataFrame) -> DataFrame:
    """``month``, ``vendor_key`` and ``n``, the invoices of each vendor known at each month end."""
    return totals_by_month(changes, "vendor_key", {"n": F.col("sign")}).where("n > 0")
