-- Training index of each scoring invoice's category; -1 when null or unseen.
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
hol AS (SELECT DISTINCT day FROM holidays WHERE day IS NOT NULL)
SELECT s.invoice_id, coalesce(ci.idx, -1) AS category_idx FROM score s LEFT JOIN ci ON s.category_key = ci.category
