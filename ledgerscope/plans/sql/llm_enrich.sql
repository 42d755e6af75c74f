-- Per invoice: attempts, and the status and text of its last recorded reply.
WITH last AS (
  SELECT invoice_id, count(*) OVER (PARTITION BY invoice_id) AS n_attempts, http_status, body,
         row_number() OVER (PARTITION BY invoice_id ORDER BY requested_at DESC, reply_id DESC) AS rn
  FROM chat_replies),
p AS (SELECT invoice_id, n_attempts, http_status,
             CASE WHEN json_valid(body) THEN json_extract(body, '$.choices[0].message.content') END AS cj
      FROM last WHERE rn = 1),
s AS (SELECT *, CASE WHEN json_type(cj) = 'VARCHAR' THEN trim(json_extract_string(cj, '$'), ' '||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)) END AS content FROM p)
SELECT invoice_id, n_attempts,
       CASE WHEN http_status IS NULL THEN 'unreachable'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN content IS NULL THEN 'malformed'
            WHEN content = '' THEN 'empty'
            ELSE 'ok' END AS status,
       CASE WHEN http_status = 200 AND content <> '' THEN content END AS text
FROM s
