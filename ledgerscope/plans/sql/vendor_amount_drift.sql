-- Median amount per vendor and month against all invoices of the twelve months before.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS place FROM invoices
),
amounts AS (
  SELECT lower(trim(nfc_normalize(vendor))) AS vendor_key,
         date_trunc('month', issued_on)::date AS month, amount_czk
  FROM ranked WHERE place = 1 AND amount_czk IS NOT NULL
),
months AS (
  SELECT vendor_key, month, count(*) AS n, median(amount_czk) AS amount_median FROM amounts GROUP BY ALL
),
compared AS (
  SELECT m.vendor_key, m.month, m.n, m.amount_median, count(a.amount_czk) AS trailing_n, median(a.amount_czk) AS trailing_median
  FROM months m LEFT JOIN amounts a
    ON a.vendor_key = m.vendor_key AND a.month < m.month AND a.month >= m.month - INTERVAL 12 MONTH
  GROUP BY ALL
)
SELECT *, CASE WHEN trailing_median > 0 THEN amount_median / trailing_median END AS times_trailing,
       coalesce(trailing_median > 0 AND (amount_median / trailing_median >= 2 OR amount_median / trailing_median <= 0.5), false) AS is_jump
FROM compared
