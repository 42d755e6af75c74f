-- Category statistics at every month end, fitted from scratch on the rows ingested by then.
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(ingested_at)::TIMESTAMP), max(ingested_at)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
  FROM invoices
), known AS (
  SELECT month, lower(trim(category)) AS category, amount_czk,
         row_number() OVER (PARTITION BY month, invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
  FROM months JOIN invoices ON ingested_at::TIMESTAMP < month + INTERVAL 1 MONTH
)
SELECT month, category, count(*) AS n, avg(amount_czk) AS mean, coalesce(stddev_samp(amount_czk), 1.0) AS std
FROM known WHERE rn = 1 AND category IS NOT NULL AND amount_czk IS NOT NULL GROUP BY month, category
