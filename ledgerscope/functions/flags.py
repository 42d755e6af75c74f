"""Scalar invoice features and red-flag tests, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def log_amount(amount: Column | str = "amount_czk") -> Column:
    """ln(1 + amount); null when the amount is null or at most -1."""
    a = _c(amount)
    return F.when(a > -1, F.log1p(a))


def is_weekend(day: Column | str = "issued_on") -> Column:
    """1 on Saturday or Sunday, else 0 (null day gives null)."""
    return (F.weekday(_c(day)) >= 5).cast("int")


def missing_po(po: Column | str = "po_number") -> Column:
    """1 when the purchase order is null or empty; white space counts as present."""
    return (F.coalesce(_c(po), F.lit("")) == "").cast("int")


def round_sum(amount: Column | str = "amount_czk", rounded: bool = True, floor: bool = True) -> Column:
    """1 when the amount is a multiple of 10000.

    ``rounded`` tests the amount rounded half-even to cents, ``floor`` also
    requires an unrounded amount of at least 10000. Null amount gives 0.
    """
    a = _c(amount)
    base = F.bround(a, 2) if rounded else a
    test = (base % F.lit(config.ROUND_UNIT)) == 0
    if floor:
        test = test & (a >= config.ROUND_UNIT)
    return F.coalesce(test, F.lit(False)).cast("int")


def days_to_due(issued: Column | str = "issued_on", due: Column | str = "due_on") -> Column:
    """Signed whole days from issue to due date; null when either is null."""
    return F.datediff(_c(due), _c(issued))


def midnight_utc(day: Column | str = "issued_on") -> Column:
    """The instant 00:00 UTC of a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(_c(day)).cast("long") * 86400)
