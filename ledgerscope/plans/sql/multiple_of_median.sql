-- Amount of each scoring invoice over its vendor's historical median.
WITH cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
),
score AS (SELECT * FROM cur WHERE issued_on >= DATE '2026-01-01'),
pairs AS (SELECT s.invoice_id AS qid, h.* FROM score s JOIN cur h ON h.vendor_key = s.vendor_key AND h.invoice_id <> s.invoice_id),
cats AS (SELECT qid, category_key, count(*) AS c,
                row_number() OVER (PARTITION BY qid ORDER BY count(*) DESC, category_key) AS r
         FROM pairs WHERE category_key IS NOT NULL GROUP BY qid, category_key),
p AS (SELECT qid, count(*) AS n,
       quantile_cont(amount_czk, 0.5) AS amount_median, quantile_cont(amount_czk, 0.1) AS amount_p10,
       quantile_cont(amount_czk, 0.9) AS amount_p90, max(amount_czk) AS amount_max,
       CAST(sum(CASE WHEN coalesce(po_number, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_po_count,
       CAST(sum(CASE WHEN isodow(issued_on) >= 6 THEN 1 ELSE 0 END) AS BIGINT) AS weekend_count,
       CAST(sum(CASE WHEN amount_czk % 10000 = 0 AND amount_czk >= 10000 THEN 1 ELSE 0 END) AS BIGINT) AS round_sum_count,
       max(issued_on) AS last_seen FROM pairs GROUP BY qid),
hist AS (
SELECT s.invoice_id, s.vendor_key, coalesce(p.n, 0) AS n, p.n IS NULL AS is_new_vendor,
       p.amount_median, p.amount_p10, p.amount_p90, p.amount_max,
       cats.category_key AS typical_category, cats.c AS typical_category_count,
       p.missing_po_count, p.weekend_count, p.round_sum_count, p.last_seen
FROM score s LEFT JOIN p ON p.qid = s.invoice_id LEFT JOIN cats ON cats.qid = s.invoice_id AND cats.r = 1)
SELECT s.invoice_id, CASE WHEN hist.amount_median > 0 THEN s.amount_czk / hist.amount_median END AS multiple_of_median
FROM score s JOIN hist USING (invoice_id)
