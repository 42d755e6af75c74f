"""Defaults shared by the jobs. Every job also takes these as parameters."""

from __future__ import annotations

import datetime as _dt

# Invoices issued before this day train the model; the rest are scored.
SPLIT_DATE = _dt.date(2026, 1, 1)

# The nine model features, in matrix order.
FEATURES = (
    "log_amount",
    "amount_zscore_in_category",
    "is_weekend",
    "is_holiday",
    "missing_po",
    "vendor_frequency",
    "round_sum_flag",
    "days_to_due",
    "category_idx",
)

# The scheduled retraining variant drops the holiday flag.
SCHEDULED_FEATURES = tuple(f for f in FEATURES if f != "is_holiday")

# Isolation forest defaults.
N_TREES = 200
MAX_SAMPLES = 256
CONTAMINATION = 0.03
SEED = 42

# Promotion gate.
MIN_ROC_AUC = 0.85

# Rule thresholds (CZK).
HIGH_AMOUNT = 100_000.0
ROUND_UNIT = 10_000.0
ZSCORE_LIMIT = 3.0

# Review queue sizes offered to reviewers.
TOP_K = 25
PRECISION_KS = (50, 100, 200, 500)

# Point-in-time feature lookups ignore versions older than this.
FEATURE_TTL_DAYS = 365
