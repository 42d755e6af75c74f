-- Rows loaded per batch against the rows declared and the sender's usual size.
WITH b AS (
  SELECT l.batch_id, lower(trim(s.sender)) AS sender, l.kind, l.received_at, l.declared_rows,
         (SELECT count(*) FROM invoices i WHERE i.batch_id = l.batch_id) AS rows_loaded
  FROM load_batches l LEFT JOIN batch_senders s ON s.batch_id = l.batch_id
), u AS (
  SELECT b.*, (SELECT median(e.rows_loaded) FROM b e WHERE b.kind = 'regular' AND e.kind = 'regular' AND e.sender = b.sender
                                                     AND e.received_at < b.received_at) AS usual_rows
  FROM b
)
SELECT batch_id, sender, kind, rows_loaded, declared_rows, usual_rows,
       CASE WHEN rows_loaded < declared_rows THEN 'below_declared' WHEN rows_loaded <= usual_rows / 2 THEN 'below_usual' END AS hold_reason
FROM u
