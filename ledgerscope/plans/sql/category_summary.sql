-- Count, total and mean amount per category of the current invoices.
WITH cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
)
SELECT category_key AS category, count(*) AS n_invoices, sum(amount_czk) AS total_amount, avg(amount_czk) AS mean_amount
FROM cur GROUP BY category_key
