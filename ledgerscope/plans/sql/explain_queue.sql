-- The queue top 25 with the outcome of each invoice's last recorded reply, or a fixed fallback text per status.
WITH RECURSIVE cur AS (
  SELECT * EXCLUDE (rn),
         lower(trim(nfc_normalize(vendor))) AS vendor_key,
         lower(trim(category)) AS category_key
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM invoices)
  WHERE rn = 1
),
train AS (SELECT * FROM cur WHERE issued_on < DATE '2026-01-01'),
score AS (SELECT * FROM cur WHERE issued_on >= DATE '2026-01-01'),
vf AS (SELECT vendor_key, count(*) AS n FROM train GROUP BY vendor_key),
cs AS (SELECT category_key AS category, avg(amount_czk) AS mean, coalesce(stddev_samp(amount_czk), 1.0) AS std
       FROM train WHERE category_key IS NOT NULL AND amount_czk IS NOT NULL GROUP BY category_key),
ci AS (SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS idx
       FROM (SELECT DISTINCT category_key AS category FROM train WHERE category_key IS NOT NULL)),
hol AS (SELECT DISTINCT day FROM holidays WHERE day IS NOT NULL),
f AS (SELECT r.invoice_id,
       CAST(CASE WHEN r.amount_czk > -1 THEN ln(1 + r.amount_czk) END AS DOUBLE) AS log_amount,
       CAST(CASE WHEN cs.mean IS NOT NULL THEN (r.amount_czk - cs.mean) / (CASE WHEN cs.std IS NULL OR cs.std = 0 THEN 1.0 ELSE cs.std END) END AS DOUBLE) AS amount_zscore_in_category,
       CAST(CASE WHEN isodow(r.issued_on) >= 6 THEN 1 ELSE 0 END AS DOUBLE) AS is_weekend,
       CAST(CASE WHEN r.issued_on IN (SELECT day FROM hol) THEN 1 ELSE 0 END AS DOUBLE) AS is_holiday,
       CAST(CASE WHEN coalesce(r.po_number, '') = '' THEN 1 ELSE 0 END AS DOUBLE) AS missing_po,
       CAST(coalesce(vf.n, 0) AS DOUBLE) AS vendor_frequency,
       CAST(CASE WHEN coalesce(round_even(r.amount_czk, 2) % 10000 = 0 AND r.amount_czk >= 10000, false) THEN 1 ELSE 0 END AS DOUBLE) AS round_sum_flag,
       CAST(r.due_on - r.issued_on AS DOUBLE) AS days_to_due,
       CAST(coalesce(ci.idx, -1) AS DOUBLE) AS category_idx
FROM score r
LEFT JOIN vf ON r.vendor_key = vf.vendor_key
LEFT JOIN cs ON r.category_key = cs.category
LEFT JOIN ci ON r.category_key = ci.category),
m AS (SELECT * FROM model_versions ORDER BY created_at DESC, model_version DESC LIMIT 1),
nodes AS (
  SELECT n.*,
         (n.feature_idx IS NOT NULL AND n.split_value IS NOT NULL AND n.left_id IS NOT NULL AND n.right_id IS NOT NULL
          AND n.left_id <> n.right_id AND n.feature_idx >= 0 AND n.feature_idx < len(m.feature_names)
          AND EXISTS (SELECT 1 FROM forest_nodes c WHERE c.model_version = n.model_version AND c.tree_id = n.tree_id AND c.node_id = n.left_id)
          AND EXISTS (SELECT 1 FROM forest_nodes c WHERE c.model_version = n.model_version AND c.tree_id = n.tree_id AND c.node_id = n.right_id)) AS is_split
  FROM forest_nodes n JOIN m USING (model_version)),
fv AS (SELECT f.invoice_id, map(['log_amount', 'amount_zscore_in_category', 'is_weekend', 'is_holiday', 'missing_po', 'vendor_frequency', 'round_sum_flag', 'days_to_due', 'category_idx'], [f.log_amount, f.amount_zscore_in_category, f.is_weekend, f.is_holiday, f.missing_po, f.vendor_frequency, f.round_sum_flag, f.days_to_due, f.category_idx]) AS vals FROM f),
x AS (
  SELECT fv.invoice_id,
         list_transform(range(1, len(m.feature_names) + 1), lambda i:
           (coalesce(CASE WHEN isnan(map_extract(fv.vals, m.feature_names[i])[1]) THEN NULL ELSE map_extract(fv.vals, m.feature_names[i])[1] END,
                     m.scaler_mean[i]) - m.scaler_mean[i])
           / CASE WHEN m.scaler_std[i] = 0 THEN 1.0 ELSE m.scaler_std[i] END) AS v
  FROM fv, m),
trees AS (SELECT DISTINCT tree_id FROM nodes WHERE node_id = 0),
walk AS (
  SELECT x.invoice_id, t.tree_id, 0 AS node_id FROM x CROSS JOIN trees t
  UNION ALL
  SELECT w.invoice_id, w.tree_id,
         CASE WHEN x.v[n.feature_idx + 1] < n.split_value THEN n.left_id ELSE n.right_id END
  FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN x ON x.invoice_id = w.invoice_id
  WHERE n.is_split),
h AS (
  SELECT w.invoice_id,
         sum(CAST(round((n.depth + CASE WHEN n.leaf_size > 2 THEN 2 * (ln(n.leaf_size - 1) + 0.5772156649) - 2.0 * (n.leaf_size - 1) / n.leaf_size
                                        WHEN n.leaf_size = 2 THEN 1.0 ELSE 0.0 END) * 1e9) AS BIGINT)) / 1e9 / count(*) AS mh
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE NOT n.is_split
  GROUP BY w.invoice_id),
c AS (SELECT 2 * (ln(max_samples - 1) + 0.5772156649) - 2.0 * (max_samples - 1) / max_samples AS cn, score_offset FROM m),
scored AS (SELECT h.invoice_id, pow(2.0, -h.mh / c.cn) AS raw_score, pow(2.0, -h.mh / c.cn) - c.score_offset AS anomaly_score FROM h, c),
reasons AS (
  SELECT f.invoice_id,
         list_filter([
           CASE WHEN f.missing_po = 1 AND s.amount_czk > 100000 THEN 'high_amount_no_po' END,
           CASE WHEN f.round_sum_flag = 1 THEN 'round_amount' END,
           CASE WHEN f.is_weekend = 1 OR f.is_holiday = 1 THEN 'non_business_day' END,
           CASE WHEN abs(f.amount_zscore_in_category) > 3 THEN 'category_outlier' END,
           CASE WHEN f.vendor_frequency <= 1 AND s.amount_czk > 100000 THEN 'new_vendor_high_amount' END],
           lambda x: x IS NOT NULL) AS codes
  FROM f JOIN score s USING (invoice_id)),
queue AS (
  SELECT CAST(row_number() OVER (ORDER BY sc.anomaly_score DESC, s.invoice_id) AS INTEGER) AS rank,
         s.invoice_id, s.vendor, s.amount_czk, s.issued_on, s.po_number, s.approver, sc.anomaly_score,
         CASE WHEN sc.anomaly_score > 0 THEN 1 ELSE 0 END AS is_flagged,
         CASE WHEN len(r.codes) = 0 THEN 'combined_signals' ELSE array_to_string(r.codes, '; ') END AS reason
  FROM score s JOIN scored sc USING (invoice_id) JOIN reasons r USING (invoice_id)),
last AS (
  SELECT invoice_id, count(*) OVER (PARTITION BY invoice_id) AS n_attempts, http_status, body,
         row_number() OVER (PARTITION BY invoice_id ORDER BY requested_at DESC, reply_id DESC) AS rn
  FROM chat_replies),
p AS (SELECT invoice_id, n_attempts, http_status,
             CASE WHEN json_valid(body) THEN json_extract(body, '$.choices[0].message.content') END AS cj
      FROM last WHERE rn = 1),
s AS (SELECT *, CASE WHEN json_type(cj) = 'VARCHAR' THEN trim(json_extract_string(cj, '$'), ' '||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)) END AS content FROM p),
enriched AS (SELECT invoice_id, n_attempts,
       CASE WHEN http_status IS NULL THEN 'unreachable'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN content IS NULL THEN 'malformed'
            WHEN content = '' THEN 'empty'
            ELSE 'ok' END AS status,
       CASE WHEN http_status = 200 AND content <> '' THEN content END AS text
FROM s)
SELECT q.rank, q.invoice_id, q.anomaly_score, q.reason, coalesce(e.status, 'missing') AS status,
       CASE coalesce(e.status, 'missing')
            WHEN 'ok' THEN e.text
            WHEN 'unreachable' THEN '(Vysvětlení není k dispozici: služba pro generování textu nebyla dostupná.)'
            WHEN 'http_error' THEN '(Vysvětlení není k dispozici: služba vrátila chybu.)'
            WHEN 'malformed' THEN '(Vysvětlení není k dispozici: odpověď služby měla neočekávaný tvar.)'
            WHEN 'empty' THEN '(Vysvětlení není k dispozici: služba vrátila prázdnou odpověď.)'
            ELSE '(Vysvětlení zatím nebylo vyžádáno.)' END AS explanation
FROM queue q LEFT JOIN enriched e ON e.invoice_id = q.invoice_id
WHERE q.rank <= 25
