-- Injected anomalies and duplicate copies of the scoring rows, scored; ROC-AUC over the injected label.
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
btk AS (SELECT *, CAST(regexp_extract(invoice_id, '^INV-([0-9]+)', 1) AS BIGINT) AS kk FROM score WHERE amount_czk IS NOT NULL),
btm AS (SELECT *, kk % 200 AS slot, kk // 200 AS j, CAST(round(amount_czk * 100) AS BIGINT) AS c FROM btk),
btinj AS (
  SELECT invoice_id,
         CASE WHEN slot = 2 THEN 'NEW-' || CAST(kk AS VARCHAR) ELSE vendor END AS vendor,
         category_key,
         CASE slot WHEN 0 THEN 50000.0 * (1 + j % 5) WHEN 2 THEN 180000 + c * 4 / 100.0
                   WHEN 3 THEN c * (6 + j % 7) / 100.0 WHEN 4 THEN 120000 + c * 3 / 100.0 ELSE amount_czk END AS amount_czk,
         CASE WHEN slot = 1 THEN CAST(issued_on + CAST(6 - isodow(issued_on) AS INTEGER) AS DATE) ELSE issued_on END AS issued_on,
         due_on,
         CASE WHEN slot = 4 THEN NULL ELSE po_number END AS po_number,
         CASE WHEN slot < 5 THEN 1 ELSE 0 END AS is_injected
  FROM btm
  UNION ALL
  SELECT invoice_id || '-D', vendor, category_key, amount_czk, CAST(issued_on + CAST(1 + j % 5 AS INTEGER) AS DATE),
         CAST(due_on + CAST(1 + j % 5 AS INTEGER) AS DATE), po_number, 1
  FROM btm WHERE slot = 5),
bt AS (SELECT *, lower(trim(nfc_normalize(vendor))) AS vendor_key FROM btinj),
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
FROM bt r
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
lab AS (SELECT sc.invoice_id, sc.anomaly_score AS s, bt.is_injected AS y FROM scored sc JOIN bt USING (invoice_id)),
tot AS (SELECT count(*) AS n, CAST(sum(y) AS BIGINT) AS p, CAST(count(*) FILTER (WHERE y = 1 AND s > 0) AS BIGINT) AS flagged FROM lab),
rk AS (SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS r FROM lab)
SELECT tot.n AS n_rows, tot.p AS n_injected,
       CASE WHEN tot.p = 0 OR tot.n = tot.p THEN 0.0
            ELSE ((SELECT sum(r) FROM rk WHERE y = 1) - tot.p * (tot.p + 1) / 2.0) / (tot.p * (tot.n - tot.p)) END AS roc_auc,
       tot.flagged AS n_injected_flagged
FROM tot
