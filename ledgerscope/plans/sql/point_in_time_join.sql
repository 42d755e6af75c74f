-- For each request, the latest feature version at or before it and at most 365 days old.
WITH c AS (
  SELECT r.request_id, r.invoice_id, r.request_ts, f.* EXCLUDE (invoice_id),
         row_number() OVER (PARTITION BY r.request_id ORDER BY f.event_timestamp DESC, f.created_at DESC) AS rn
  FROM feature_requests r JOIN feature_log f
    ON f.invoice_id = r.invoice_id AND f.event_timestamp <= r.request_ts
   AND f.event_timestamp >= r.request_ts - INTERVAL 365 DAYS)
SELECT r.request_id, r.invoice_id, r.request_ts, c.event_timestamp,
       c.log_amount, c.amount_zscore_in_category, c.is_weekend, c.is_holiday, c.missing_po, c.vendor_frequency, c.round_sum_flag, c.days_to_due, c.category_idx
FROM feature_requests r LEFT JOIN c ON c.request_id = r.request_id AND c.rn = 1
