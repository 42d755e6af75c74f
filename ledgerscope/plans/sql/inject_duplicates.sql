-- Current invoices plus labelled duplicate copies of key-chosen ones.
WITH cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
),
k AS (SELECT *, CAST(regexp_extract(invoice_id, '^INV-([0-9]+)', 1) AS BIGINT) AS kk FROM cur WHERE amount_czk IS NOT NULL)
SELECT invoice_id, vendor, amount_czk, issued_on, due_on, po_number, CAST(NULL AS VARCHAR) AS injected_kind, 0 AS is_injected FROM k
UNION ALL
SELECT invoice_id || '-D', vendor, amount_czk, CAST(issued_on + CAST(1 + (kk // 200) % 5 AS INTEGER) AS DATE),
       CAST(due_on + CAST(1 + (kk // 200) % 5 AS INTEGER) AS DATE), po_number, 'duplicate', 1
FROM k WHERE kk % 200 = 5
