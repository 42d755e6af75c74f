-- Round-sum flag per current invoice (amount rounded half-even to cents).
WITH cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
)
SELECT invoice_id, CASE WHEN coalesce(round_even(amount_czk, 2) % 10000 = 0 AND amount_czk >= 10000, false) THEN 1 ELSE 0 END AS round_sum_flag FROM cur
