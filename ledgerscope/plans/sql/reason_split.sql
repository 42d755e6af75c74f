-- The reason strings of the scoring rows split back into lists of codes.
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
f AS (SELECT r.invoice_id,
       CAST(CASE WHEN r.amount_czk > -1 THEN ln(1 + r.amount_czk) END AS DOUBLE) AS log_amount,
       CAST(CASE WHEN cs.mean IS NOT NULL THEN (r.amount_czk - cs.mean) / (CASE WHEN cs.std IS NULL OR cs.std = 0 THEN 1.0 ELSE cs.std END) END AS DOUBLE) AS amount_zscore_in_category,
       CAST(CASE WHEN isodow(r.issued_on) >= 6 THEN 1 ELSE 0 END AS DOUBLE) AS is_weekend,
       CAST(CASE WHEN r.issued_on IN (SELECT day FROM hol) THEN 1 ELSE 0 END AS DOUBLE) AS is_holiday,
       CAST(CASE WHEN coalesce(r.po_number, '') = '' THEN 1 ELSE 0 END AS DOUBLE) AS missing_po,
       CAST(coalesce(vf.n, 0) AS DOUBLE) AS vendor_frequency,
       CAST(CASE WHEN coalesce(round_even(r.amount_czk, 2) % 10000 = 0 AND r.amount_czk >= 10000, false) THEN 1 ELSE 0 END AS DOUBLE) AS round_sum_flag,
       CAST(r.due_on - r.issued_on AS DOUBLE) AS days_to_due,
       CAST(coalesce(ci.idx, -1) AS DOUBLE) AS category_idx
FROM score r
LEFT JOIN vf ON r.vendor_key = vf.vendor_key
LEFT JOIN cs ON r.category_key = cs.category
LEFT JOIN ci ON r.category_key = ci.category),
j AS (SELECT f.*, s.amount_czk FROM f JOIN score s USING (invoice_id)),
c AS (SELECT invoice_id, list_filter([
        CASE WHEN missing_po = 1 AND amount_czk > 100000 THEN 'high_amount_no_po' END,
        CASE WHEN round_sum_flag = 1 THEN 'round_amount' END,
        CASE WHEN is_weekend = 1 OR is_holiday = 1 THEN 'non_business_day' END,
        CASE WHEN abs(amount_zscore_in_category) > 3 THEN 'category_outlier' END,
        CASE WHEN vendor_frequency <= 1 AND amount_czk > 100000 THEN 'new_vendor_high_amount' END], lambda x: x IS NOT NULL) AS codes
      FROM j),
rs AS (SELECT invoice_id,CASE WHEN len(codes) = 0 THEN 'combined_signals' ELSE array_to_string(codes, '; ') END AS reason FROM c)
SELECT invoice_id, list_filter(list_transform(string_split(coalesce(reason, ''), ';'), lambda x: trim(x)), lambda x: x <> '') AS reason_list FROM rs
