-- Current invoices repeating the previous invoice of the same vendor and amount within 7 days.
WITH cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
),
o AS (SELECT invoice_id, vendor_key, amount_czk, issued_on,
             lag(invoice_id) OVER w AS previous_invoice_id, lag(issued_on) OVER w AS prev_day
      FROM cur WHERE amount_czk IS NOT NULL
      WINDOW w AS (PARTITION BY vendor_key, amount_czk ORDER BY issued_on, invoice_id))
SELECT invoice_id, previous_invoice_id, vendor_key, amount_czk, CAST(issued_on - prev_day AS INTEGER) AS days_apart
FROM o WHERE prev_day IS NOT NULL AND issued_on - prev_day <= 7
