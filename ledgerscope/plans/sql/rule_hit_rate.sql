-- Count and share of current invoices hit by the red-flag rules.
WITH cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
)
SELECT CAST(count(*) FILTER (WHERE coalesce((coalesce(po_number, '') = '' AND amount_czk > 100000) OR coalesce(amount_czk % 10000 = 0, false) OR isodow(issued_on) >= 6, false)) AS BIGINT) AS n_hits, count(*) AS n_rows,
       CAST(count(*) FILTER (WHERE coalesce((coalesce(po_number, '') = '' AND amount_czk > 100000) OR coalesce(amount_czk % 10000 = 0, false) OR isodow(issued_on) >= 6, false)) AS DOUBLE) / nullif(count(*), 0) AS hit_share
FROM cur
