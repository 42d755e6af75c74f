-- Anomaly counts and rates over labelled current invoices: a total row and one row per type.
WITH cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
),
lab AS (SELECT * FROM cur WHERE is_anomaly IS NOT NULL),
tot AS (SELECT count(*) AS n FROM lab)
SELECT CAST(NULL AS VARCHAR) AS anomaly_type, count(*) AS n_rows, CAST(count(*) FILTER (WHERE is_anomaly = 1) AS BIGINT) AS n_anomalies,
       CAST(count(*) FILTER (WHERE is_anomaly = 1) AS DOUBLE) / nullif(count(*), 0) AS anomaly_rate
FROM lab
UNION ALL
SELECT anomaly_type, count(*) AS n_rows, count(*) AS n_anomalies, CAST(count(*) AS DOUBLE) / (SELECT n FROM tot) AS anomaly_rate
FROM lab WHERE is_anomaly = 1 AND anomaly_type IS NOT NULL AND anomaly_type <> '' GROUP BY anomaly_type
