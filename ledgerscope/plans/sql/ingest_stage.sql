-- Rows staged by the staging job: every delivered row.
SELECT count(*) AS rows_staged FROM invoices
