-- Holiday flag per current invoice.
WITH cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
)
SELECT invoice_id, CASE WHEN issued_on IN (SELECT day FROM holidays WHERE day IS NOT NULL) THEN 1 ELSE 0 END AS is_holiday FROM cur
