-- Months without a bill after six months in a row with one.
WITH cur AS (
  SELECT * EXCLUDE (rn), lower(trim(nfc_normalize(vendor))) AS vendor_key, date_trunc('month', issued_on)::DATE AS m
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
), months AS (
  SELECT unnest(generate_series(min(m), max(m) - INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS month FROM cur
), series AS (SELECT DISTINCT vendor_key, cost_center FROM cur WHERE cost_center IS NOT NULL)
SELECT s.vendor_key, s.cost_center, month, max(issued_on) AS last_issued_on, count(*) AS n_invoices, median(amount_czk) AS usual_amount
FROM series s CROSS JOIN months
JOIN cur c ON c.vendor_key = s.vendor_key AND c.cost_center = s.cost_center AND m < month AND m >= month - INTERVAL 6 MONTH
WHERE NOT EXISTS (SELECT 1 FROM cur d WHERE d.vendor_key = s.vendor_key AND d.cost_center = s.cost_center AND d.m = month)
GROUP BY ALL HAVING count(DISTINCT m) = 6
