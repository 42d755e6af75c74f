-- Exact per-vendor history over training invoices.
WITH cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
),
train AS (SELECT * FROM cur WHERE issued_on < DATE '2026-01-01'),
cats AS (SELECT vendor_key, category_key, count(*) AS c,
                row_number() OVER (PARTITION BY vendor_key ORDER BY count(*) DESC, category_key) AS r
         FROM train WHERE category_key IS NOT NULL GROUP BY vendor_key, category_key),
p AS (SELECT vendor_key, count(*) AS n,
       quantile_cont(amount_czk, 0.5) AS amount_median, quantile_cont(amount_czk, 0.1) AS amount_p10,
       quantile_cont(amount_czk, 0.9) AS amount_p90, max(amount_czk) AS amount_max,
       CAST(sum(CASE WHEN coalesce(po_number, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_po_count,
       CAST(sum(CASE WHEN isodow(issued_on) >= 6 THEN 1 ELSE 0 END) AS BIGINT) AS weekend_count,
       CAST(sum(CASE WHEN amount_czk % 10000 = 0 AND amount_czk >= 10000 THEN 1 ELSE 0 END) AS BIGINT) AS round_sum_count,
       max(issued_on) AS last_seen FROM train GROUP BY vendor_key)
SELECT p.vendor_key, p.n, p.amount_median, p.amount_p10, p.amount_p90, p.amount_max,
       cats.category_key AS typical_category, cats.c AS typical_category_count,
       p.missing_po_count, p.weekend_count, p.round_sum_count, p.last_seen
FROM p LEFT JOIN cats ON p.vendor_key = cats.vendor_key AND cats.r = 1
