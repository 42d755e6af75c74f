-- Stored feature vectors labelled -1 (anomaly) or 1 by the nine-feature model; repeats kept.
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
f AS MATERIALIZED (SELECT CAST(row_number() OVER () AS VARCHAR) AS invoice_id, invoice_id AS key, event_timestamp, * EXCLUDE (invoice_id, event_timestamp, created_at) FROM feature_log),
m AS (SELECT * FROM model_versions WHERE len(feature_names) = 9 ORDER BY created_at DESC, model_version DESC LIMIT 1),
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
scored AS (SELECT h.invoice_id, pow(2.0, -h.mh / c.cn) AS raw_score, pow(2.0, -h.mh / c.cn) - c.score_offset AS anomaly_score FROM h, c)
SELECT f.key AS invoice_id, f.event_timestamp, sc.anomaly_score, CASE WHEN sc.anomaly_score > 0 THEN -1 ELSE 1 END AS label FROM scored sc JOIN f USING (invoice_id)
