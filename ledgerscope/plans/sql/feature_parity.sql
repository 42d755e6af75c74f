-- Stored snapshot against recomputed features of the current invoices, three features at 4 decimals.
WITH cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
),
train AS (SELECT * FROM cur WHERE issued_on < DATE '2026-01-01'),
score AS (SELECT * FROM cur WHERE issued_on >= DATE '2026-01-01'),
vf AS (SELECT vendor_key, count(*) AS n FROM train GROUP BY vendor_key),
cs AS (SELECT category_key AS category, avg(amount_czk) AS mean, coalesce(stddev_samp(amount_czk), 1.0) AS std
       FROM train WHERE category_key IS NOT NULL AND amount_czk IS NOT NULL GROUP BY category_key),
ci AS (SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS idx
       FROM (SELECT DISTINCT category_key AS category FROM train WHERE category_key IS NOT NULL)),
hol AS (SELECT DISTINCT day FROM holidays WHERE day IS NOT NULL),
rec AS (SELECT r.invoice_id, to_timestamp(epoch(CAST(r.issued_on AS TIMESTAMP))) AS event_timestamp,
       CAST(CASE WHEN r.amount_czk > -1 THEN ln(1 + r.amount_czk) END AS DOUBLE) AS log_amount,
       CAST(CASE WHEN cs.mean IS NOT NULL THEN (r.amount_czk - cs.mean) / (CASE WHEN cs.std IS NULL OR cs.std = 0 THEN 1.0 ELSE cs.std END) END AS DOUBLE) AS amount_zscore_in_category,
       CAST(CASE WHEN isodow(r.issued_on) >= 6 THEN 1 ELSE 0 END AS DOUBLE) AS is_weekend,
       CAST(CASE WHEN r.issued_on IN (SELECT day FROM hol) THEN 1 ELSE 0 END AS DOUBLE) AS is_holiday,
       CAST(CASE WHEN coalesce(r.po_number, '') = '' THEN 1 ELSE 0 END AS DOUBLE) AS missing_po,
       CAST(coalesce(vf.n, 0) AS DOUBLE) AS vendor_frequency,
       CAST(CASE WHEN coalesce(round_even(r.amount_czk, 2) % 10000 = 0 AND r.amount_czk >= 10000, false) THEN 1 ELSE 0 END AS DOUBLE) AS round_sum_flag,
       CAST(r.due_on - r.issued_on AS DOUBLE) AS days_to_due,
       CAST(coalesce(ci.idx, -1) AS DOUBLE) AS category_idx
FROM cur r
LEFT JOIN vf ON r.vendor_key = vf.vendor_key
LEFT JOIN cs ON r.category_key = cs.category
LEFT JOIN ci ON r.category_key = ci.category
),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY event_timestamp DESC, created_at DESC) AS rn
    FROM feature_log)
  WHERE rn = 1
)
SELECT s.invoice_id,
       round_even(CASE WHEN isnan(s.log_amount) THEN NULL ELSE s.log_amount END, 4) IS NOT DISTINCT FROM round_even(CASE WHEN isnan(r.log_amount) THEN NULL ELSE r.log_amount END, 4) AS log_amount_match,
       round_even(CASE WHEN isnan(s.amount_zscore_in_category) THEN NULL ELSE s.amount_zscore_in_category END, 4) IS NOT DISTINCT FROM round_even(CASE WHEN isnan(r.amount_zscore_in_category) THEN NULL ELSE r.amount_zscore_in_category END, 4) AS zscore_match,
       round_even(CASE WHEN isnan(s.vendor_frequency) THEN NULL ELSE s.vendor_frequency END, 4) IS NOT DISTINCT FROM round_even(CASE WHEN isnan(r.vendor_frequency) THEN NULL ELSE r.vendor_frequency END, 4) AS vendor_frequency_match,
       (round_even(CASE WHEN isnan(s.log_amount) THEN NULL ELSE s.log_amount END, 4) IS NOT DISTINCT FROM round_even(CASE WHEN isnan(r.log_amount) THEN NULL ELSE r.log_amount END, 4)) AND (round_even(CASE WHEN isnan(s.amount_zscore_in_category) THEN NULL ELSE s.amount_zscore_in_category END, 4) IS NOT DISTINCT FROM round_even(CASE WHEN isnan(r.amount_zscore_in_category) THEN NULL ELSE r.amount_zscore_in_category END, 4))
         AND (round_even(CASE WHEN isnan(s.vendor_frequency) THEN NULL ELSE s.vendor_frequency END, 4) IS NOT DISTINCT FROM round_even(CASE WHEN isnan(r.vendor_frequency) THEN NULL ELSE r.vendor_frequency END, 4)) AS all_match
FROM snap s JOIN rec r USING (invoice_id)
