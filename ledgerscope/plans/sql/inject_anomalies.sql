-- Current invoices with key-chosen rows turned into labelled anomalies.
WITH cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
),
k AS (SELECT *, CAST(regexp_extract(invoice_id, '^INV-([0-9]+)', 1) AS BIGINT) AS kk FROM cur WHERE amount_czk IS NOT NULL),
m AS (SELECT *, kk % 200 AS slot, kk // 200 AS j, CAST(round(amount_czk * 100) AS BIGINT) AS c FROM k)
SELECT invoice_id,
       CASE WHEN slot = 2 THEN 'NEW-' || CAST(kk AS VARCHAR) ELSE vendor END AS vendor,
       CASE slot WHEN 0 THEN 50000.0 * (1 + j % 5)
                 WHEN 2 THEN 180000 + c * 4 / 100.0
                 WHEN 3 THEN c * (6 + j % 7) / 100.0
                 WHEN 4 THEN 120000 + c * 3 / 100.0
                 ELSE amount_czk END AS amount_czk,
       CASE WHEN slot = 1 THEN CAST(issued_on + CAST(6 - isodow(issued_on) AS INTEGER) AS DATE) ELSE issued_on END AS issued_on,
       due_on,
       CASE WHEN slot = 4 THEN NULL ELSE po_number END AS po_number,
       CASE slot WHEN 0 THEN 'round_sum' WHEN 1 THEN 'off_hours' WHEN 2 THEN 'new_vendor_high'
                 WHEN 3 THEN 'amount_outlier' WHEN 4 THEN 'missing_po' END AS injected_kind,
       CASE WHEN slot < 5 THEN 1 ELSE 0 END AS is_injected
FROM m
