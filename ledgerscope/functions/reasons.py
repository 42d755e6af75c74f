"""Reason codes: five ordered rules that say why an invoice deserves a look."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config

# Stable reason codes, in the order they are listed.
HIGH_AMOUNT_NO_PO = "high_amount_no_po"
ROUND_AMOUNT = "round_amount"
NON_BUSINESS_DAY = "non_business_day"
CATEGORY_OUTLIER = "category_outlier"
NEW_VENDOR_HIGH_AMOUNT = "new_vendor_high_amount"
# Used when no rule holds and the model score alone put the row forward.
COMBINED_SIGNALS = "combined_signals"

CODES = (HIGH_AMOUNT_NO_PO, ROUND_AMOUNT, NON_BUSINESS_DAY, CATEGORY_OUTLIER, NEW_VENDOR_HIGH_AMOUNT)

SEPARATOR = "; "


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def reason_list(amount: str = "amount_czk") -> Column:
    """Array of the codes whose rule holds, in rule order, from the feature columns."""
    a = F.col(amount)
    rules = [
        (HIGH_AMOUNT_NO_PO, (F.col("missing_po") == 1) & (a > config.HIGH_AMOUNT)),
        (ROUND_AMOUNT, F.col("round_sum_flag") == 1),
        (NON_BUSINESS_DAY, (F.col("is_weekend") == 1) | (F.col("is_holiday") == 1)),
        (CATEGORY_OUTLIER, F.abs(F.col("amount_zscore_in_category")) > config.ZSCORE_LIMIT),
        (NEW_VENDOR_HIGH_AMOUNT, (F.col("vendor_frequency") <= 1) & (a > config.HIGH_AMOUNT)),
    ]
    return F.array_compact(F.array(*[F.when(_true(cond), F.lit(code)) for code, cond in rules]))


def reason_text(codes: Column) -> Column:
    """Codes joined by '; ', or the fallback code when the list is empty."""
    return F.when(F.size(codes) == 0, F.lit(COMBINED_SIGNALS)).otherwise(F.array_join(codes, SEPARATOR))


#: What reviewers read for each code.
LABELS = {
    HIGH_AMOUNT_NO_PO: "vysoká částka bez PO",
    ROUND_AMOUNT: "podezřele kulatá částka",
    NON_BUSINESS_DAY: "zaúčtováno o víkendu / svátku",
    CATEGORY_OUTLIER: "částka mimo obvyklý rozsah kategorie",
    NEW_VENDOR_HIGH_AMOUNT: "nový dodavatel s vysokou částkou",
    COMBINED_SIGNALS: "kombinace signálů (viz feature attribution)",
}


def readable_reasons(reason: Column | str, labels: dict[str, str] | None = None) -> Column:
    """A stored reason string with a label for each code; codes without a label stay as they are."""
    labels = LABELS if labels is None else labels

    def label(code: Column) -> Column:
        out = code
        for known, text in labels.items():
            out = F.when(code == known, F.lit(text)).otherwise(out)
        return out

    return F.array_join(F.transform(split_reasons(reason), label), SEPARATOR)


def split_reasons(reason: Column | str) -> Column:
    """A stored reason string back as a list: split on ';', trimmed, empty parts dropped."""
    r = F.col(reason) if isinstance(reason, str) else reason
    parts = F.transform(F.split(F.coalesce(r, F.lit("")), ";"), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != "")
