"""Matching keys: the same vendor or category written in different ways."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space of any kind (Java regex, Unicode-aware).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(col: Column) -> Column:
    """Remove white space around a string; null stays null."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def nfc(col: Column) -> Column:
    """Unicode NFC composition, computed in the JVM by ICU (null stays null).

    ASCII text is composed already and skips the call.
    """
    composed = F.call_function(
        "java_method",
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("compose"),
        F.coalesce(col, F.lit("")),
        F.lit(False),
    )
    return F.when(col.isNull() | col.rlike(r"\A\p{ASCII}*\z"), col).otherwise(composed)


def vendor_key(col: Column | str = "vendor") -> Column:
    """Vendor name in NFC, trimmed and lower-cased, so spelling variants match."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(strip(nfc(col)))


def category_key(col: Column | str = "category") -> Column:
    """Category trimmed and lower-cased; null stays null."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(strip(col))


def invoice_number(col: Column | str = "invoice_id") -> Column:
    """The digits of an ``INV-`` id as a number, used to pick rows by key."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(col, r"^INV-(\d+)", 1).try_cast("long")
