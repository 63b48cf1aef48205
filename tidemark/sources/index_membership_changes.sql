-- Symbols joining or leaving each index between consecutive run dates.
WITH entries AS (
  SELECT doc_id, index_name, run_date, landed_at, unnest(json_extract(body, '$.data[*]')) AS e,
         CAST(generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS INTEGER) AS position
  FROM index_payloads WHERE json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
),
constituents AS (
  SELECT doc_id, index_name, run_date, landed_at, position, e->>'symbol' AS symbol
  FROM entries WHERE TRY_CAST(e->>'priority' AS BIGINT) = 0
),
newest_doc AS (
  SELECT index_name, run_date, arg_max(doc_id, (landed_at, doc_id)) AS doc_id FROM index_payloads GROUP BY ALL
),
current AS (
  SELECT c.* FROM constituents c JOIN newest_doc n ON n.doc_id = c.doc_id
),
ledger AS (
  SELECT run_date, symbol, arg_max(status, seq) AS status, arg_max(location, seq) AS location, max(seq) AS seq
  FROM fetch_ledger GROUP BY ALL
),
with_data AS (
  SELECT index_name, run_date, arg_max(doc_id, (landed_at, doc_id)) AS doc_id FROM index_payloads
  WHERE json_valid(body) AND json_type(body, '$.data') = 'ARRAY' GROUP BY ALL
),
members AS (
  SELECT DISTINCT c.index_name, c.run_date, c.symbol FROM constituents c JOIN with_data w ON w.doc_id = c.doc_id
),
dates AS (
  SELECT index_name, run_date, lag(run_date) OVER (PARTITION BY index_name ORDER BY run_date) AS prev_date
  FROM (SELECT DISTINCT index_name, run_date FROM with_data)
)
SELECT d.index_name, d.run_date, m.symbol, 'joined' AS change
FROM dates d JOIN members m ON m.index_name = d.index_name AND m.run_date = d.run_date
WHERE d.prev_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM members p WHERE p.index_name = d.index_name AND p.run_date = d.prev_date AND p.symbol = m.symbol)
UNION ALL
SELECT d.index_name, d.run_date, p.symbol, 'left'
FROM dates d JOIN members p ON p.index_name = d.index_name AND p.run_date = d.prev_date
WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.index_name = d.index_name AND m.run_date = d.run_date AND m.symbol = p.symbol)
