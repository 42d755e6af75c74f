-- The current invoice table: per invoice_id the latest delivered version, with matching keys.
WITH cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
)
SELECT invoice_id, vendor, vendor_key, category, category_key, amount_czk, issued_on, due_on, po_number,
       cost_center, approver, is_anomaly, anomaly_type, batch_id, ingested_at
FROM cur
