-- Member entries (priority 0) of every index document.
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
)
SELECT doc_id, index_name, run_date, position, symbol FROM constituents
