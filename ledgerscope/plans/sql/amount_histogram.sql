-- Sixty equal-width bins of log10 amount over positive amounts of the current invoices; the last bin is closed.
WITH cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
),
x AS (SELECT log10(amount_czk) AS x FROM cur WHERE amount_czk > 0),
w AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 60 AS width FROM x),
b AS (SELECT CASE WHEN w.width > 0 THEN least(CAST(floor((x.x - w.lo) / w.width) AS INTEGER) + 1, 60) ELSE 1 END AS bin FROM x, w),
bins AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(60)),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT bins.bin, w.lo + (bins.bin - 1) * w.width AS bin_lo, w.lo + bins.bin * w.width AS bin_hi,
       coalesce(c.n, 0) AS n_invoices
FROM bins CROSS JOIN w LEFT JOIN c ON c.bin = bins.bin
