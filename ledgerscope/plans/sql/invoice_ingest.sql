-- Per delivered batch: rows read, valid and quarantined, against the declared count.
WITH c AS (SELECT batch_id, count(*) AS rows_read,
                  count(*) FILTER (WHERE amount_czk IS NOT NULL AND due_on IS NOT NULL) AS rows_valid,
                  count(*) FILTER (WHERE amount_czk IS NULL OR due_on IS NULL) AS rows_quarantined
           FROM invoices GROUP BY batch_id)
SELECT b.batch_id, b.kind, coalesce(c.rows_read, 0) AS rows_read, CAST(coalesce(c.rows_valid, 0) AS BIGINT) AS rows_valid,
       CAST(coalesce(c.rows_quarantined, 0) AS BIGINT) AS rows_quarantined, b.declared_rows,
       b.declared_rows = coalesce(c.rows_read, 0) AS count_matches
FROM load_batches b LEFT JOIN c USING (batch_id)
