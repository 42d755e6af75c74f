-- The latest feature version of each invoice in the feature log.
WITH snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY event_timestamp DESC, created_at DESC) AS rn
    FROM feature_log)
  WHERE rn = 1
)
SELECT * FROM snap
