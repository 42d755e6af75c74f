-- Small invoices without a purchase order in runs that together exceed the limit.
WITH cur AS (
  SELECT * EXCLUDE (rn), lower(trim(nfc_normalize(vendor))) AS vendor_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
), small AS (
  SELECT *, CASE WHEN issued_on - lag(issued_on) OVER w <= 7 THEN 0 ELSE 1 END AS starts
  FROM cur WHERE coalesce(po_number, '') = '' AND amount_czk > 0 AND amount_czk <= 100000
  WINDOW w AS (PARTITION BY vendor_key, cost_center ORDER BY issued_on, invoice_id)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY vendor_key, cost_center ORDER BY issued_on, invoice_id) AS run FROM small
), totals AS (
  SELECT invoice_id, vendor_key, cost_center, issued_on, amount_czk, min(issued_on) OVER r AS run_from,
         max(issued_on) OVER r AS run_to, count(*) OVER r AS run_invoices, round(sum(amount_czk) OVER r, 2) AS run_total
  FROM runs WINDOW r AS (PARTITION BY vendor_key, cost_center, run)
)
SELECT * FROM totals WHERE run_total > 100000
