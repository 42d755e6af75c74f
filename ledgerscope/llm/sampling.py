"""A bounded, repeatable sample of labelled texts for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPAN = 1 << 20


def sample_per_label(labelled: DataFrame, label: str, text: str, max_docs: int) -> DataFrame:
    """About ``max_docs`` whole texts per label value (all, where a label has fewer).

    Rows are chosen by a hash of their text, so equal texts are chosen together
    and a rerun chooses the same rows. Rows with a null label or text are left
    out. Only labels with more than ``max_docs`` rows are in the table of rates that
    is broadcast, so it stays small however many labels there are.

    Returns the columns ``label``, ``text`` and ``weight`` (how many rows of its
    label each chosen row stands for).
    """
    rows = labelled.select(F.col(label).alias("label"), F.col(text).alias("text")).where(
        "label is not null and text is not null")
    rates = rows.groupBy("label").count().where(F.col("count") > max_docs).select(
        "label", (F.col("count") / max_docs).alias("rate"))
    weight = F.coalesce("rate", F.lit(1.0))
    draw = F.pmod(F.xxhash64("text"), F.lit(_SPAN))
    return rows.join(F.broadcast(rates), "label", "left").where(draw * weight < _SPAN).select(
        "label", "text", weight.alias("weight"))
