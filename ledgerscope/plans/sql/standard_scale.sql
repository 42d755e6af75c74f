-- Training features scaled by their mean and population deviation.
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
FROM train r
LEFT JOIN vf ON r.vendor_key = vf.vendor_key
LEFT JOIN cs ON r.category_key = cs.category
LEFT JOIN ci ON r.category_key = ci.category),
st AS (SELECT avg(log_amount) AS m_log_amount, coalesce(nullif(stddev_pop(log_amount), 0), 1.0) AS s_log_amount, avg(amount_zscore_in_category) AS m_amount_zscore_in_category, coalesce(nullif(stddev_pop(amount_zscore_in_category), 0), 1.0) AS s_amount_zscore_in_category, avg(is_weekend) AS m_is_weekend, coalesce(nullif(stddev_pop(is_weekend), 0), 1.0) AS s_is_weekend, avg(is_holiday) AS m_is_holiday, coalesce(nullif(stddev_pop(is_holiday), 0), 1.0) AS s_is_holiday, avg(missing_po) AS m_missing_po, coalesce(nullif(stddev_pop(missing_po), 0), 1.0) AS s_missing_po, avg(vendor_frequency) AS m_vendor_frequency, coalesce(nullif(stddev_pop(vendor_frequency), 0), 1.0) AS s_vendor_frequency, avg(round_sum_flag) AS m_round_sum_flag, coalesce(nullif(stddev_pop(round_sum_flag), 0), 1.0) AS s_round_sum_flag, avg(days_to_due) AS m_days_to_due, coalesce(nullif(stddev_pop(days_to_due), 0), 1.0) AS s_days_to_due, avg(category_idx) AS m_category_idx, coalesce(nullif(stddev_pop(category_idx), 0), 1.0) AS s_category_idx FROM f)
SELECT f.invoice_id, (f.log_amount - st.m_log_amount) / st.s_log_amount AS log_amount, (f.amount_zscore_in_category - st.m_amount_zscore_in_category) / st.s_amount_zscore_in_category AS amount_zscore_in_category, (f.is_weekend - st.m_is_weekend) / st.s_is_weekend AS is_weekend, (f.is_holiday - st.m_is_holiday) / st.s_is_holiday AS is_holiday, (f.missing_po - st.m_missing_po) / st.s_missing_po AS missing_po, (f.vendor_frequency - st.m_vendor_frequency) / st.s_vendor_frequency AS vendor_frequency, (f.round_sum_flag - st.m_round_sum_flag) / st.s_round_sum_flag AS round_sum_flag, (f.days_to_due - st.m_days_to_due) / st.s_days_to_due AS days_to_due, (f.category_idx - st.m_category_idx) / st.s_category_idx AS category_idx
FROM f, st
