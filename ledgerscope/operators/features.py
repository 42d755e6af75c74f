"""The model features of an invoice batch, with lookups fitted on training rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import flags
from .lookups import Lookups, apply_category, apply_holidays, apply_vendor_frequency


def add_features(
    df: DataFrame,
    lookups: Lookups,
    holidays: DataFrame | None,
    features: Sequence[str] = config.FEATURES,
    rounded_round_sum: bool = True,
) -> DataFrame:
    """Add the named features to ``df`` (current invoice columns), as doubles.

    Lookup joins are done only for the features requested. Nulls stay null,
    never NaN. ``rounded_round_sum`` selects the round-sum test on the amount
    rounded to cents (the default) or on the raw amount (scheduled variant).
    """
    wanted = set(features)
    out = df
    if "vendor_frequency" in wanted:
        out = apply_vendor_frequency(out, lookups.vendor_frequency)
    if {"amount_zscore_in_category", "category_idx"} & wanted:
        out = apply_category(out, lookups)
    if "is_holiday" in wanted:
        if holidays is None:
            raise ValueError("the is_holiday feature needs a holiday calendar")
        out = apply_holidays(out, holidays)
    scalar = {
        "log_amount": flags.log_amount("amount_czk"),
        "is_weekend": flags.is_weekend("issued_on"),
        "missing_po": flags.missing_po("po_number"),
        "round_sum_flag": flags.round_sum("amount_czk", rounded=rounded_round_sum),
        "days_to_due": flags.days_to_due("issued_on", "due_on"),
    }
    for name in features:
        if name in scalar:
            out = out.withColumn(name, scalar[name])
        elif name not in out.columns:
            raise ValueError(f"unknown feature {name!r}")
    for name in features:
        out = out.withColumn(name, F.col(name).cast("double"))
    return out


def feature_table(
    df: DataFrame,
    lookups: Lookups,
    holidays: DataFrame | None,
    features: Sequence[str] = config.FEATURES,
    rounded_round_sum: bool = True,
) -> DataFrame:
    """``invoice_id`` plus the features, in order."""
    out = add_features(df, lookups, holidays, features, rounded_round_sum)
    return out.select("invoice_id", *features)
