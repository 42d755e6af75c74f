-- Profile of the raw invoice table.
SELECT count(*) AS n_rows, count(DISTINCT invoice_id) AS n_invoice_ids, count(DISTINCT vendor) AS n_vendors_raw,
       count(DISTINCT lower(trim(nfc_normalize(vendor)))) AS n_vendor_keys,
       CAST(count(*) FILTER (WHERE amount_czk IS NULL) AS BIGINT) AS n_null_amount
FROM invoices
