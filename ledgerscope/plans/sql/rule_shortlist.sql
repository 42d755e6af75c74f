-- Current invoices hit by the red-flag rules, with the English day name.
WITH cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
)
SELECT invoice_id, vendor, amount_czk, issued_on, po_number, strftime(issued_on, '%A') AS issued_dow
FROM cur WHERE coalesce((coalesce(po_number, '') = '' AND amount_czk > 100000) OR coalesce(amount_czk % 10000 = 0, false) OR isodow(issued_on) >= 6, false)
