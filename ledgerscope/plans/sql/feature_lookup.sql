-- Snapshot features of each request's invoice in serving types.
WITH snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY event_timestamp DESC, created_at DESC) AS rn
    FROM feature_log)
  WHERE rn = 1
)
SELECT r.request_id, r.invoice_id,
       CAST(s.log_amount AS FLOAT) AS log_amount, CAST(s.amount_zscore_in_category AS FLOAT) AS amount_zscore_in_category,
       CAST(trunc(CASE WHEN isnan(s.is_weekend) THEN NULL ELSE s.is_weekend END) AS INTEGER) AS is_weekend, CAST(trunc(CASE WHEN isnan(s.is_holiday) THEN NULL ELSE s.is_holiday END) AS INTEGER) AS is_holiday, CAST(trunc(CASE WHEN isnan(s.missing_po) THEN NULL ELSE s.missing_po END) AS INTEGER) AS missing_po, CAST(trunc(CASE WHEN isnan(s.vendor_frequency) THEN NULL ELSE s.vendor_frequency END) AS INTEGER) AS vendor_frequency, CAST(trunc(CASE WHEN isnan(s.round_sum_flag) THEN NULL ELSE s.round_sum_flag END) AS INTEGER) AS round_sum_flag, CAST(trunc(CASE WHEN isnan(s.days_to_due) THEN NULL ELSE s.days_to_due END) AS INTEGER) AS days_to_due, CAST(trunc(CASE WHEN isnan(s.category_idx) THEN NULL ELSE s.category_idx END) AS INTEGER) AS category_idx
FROM feature_requests r LEFT JOIN snap s ON r.invoice_id = s.invoice_id
