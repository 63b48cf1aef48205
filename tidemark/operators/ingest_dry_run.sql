-- What an ingest of the newest landed run would read, without mapping or writing.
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
runs AS (
  SELECT d AS run_date, min(h.index_name) AS index_name
  FROM (SELECT max(run_date) AS d FROM history_payloads) p JOIN history_payloads h ON h.run_date = p.d
  GROUP BY d
),
chosen AS (
  SELECT run_date, index_name, request_symbol, arg_max(payload_id, (landed_at, payload_id)) AS payload_id
  FROM history_payloads GROUP BY ALL
),
ents AS (
  SELECT r.run_date, r.index_name, c.position, c.symbol, ch.payload_id, COALESCE(l.status = 'done', false) AS ledger_done
  FROM runs r JOIN current c ON c.index_name = r.index_name AND c.run_date = r.run_date
  LEFT JOIN ledger l ON l.run_date = c.run_date AND l.symbol = c.symbol
  LEFT JOIN chosen ch ON ch.run_date = c.run_date AND ch.index_name = c.index_name AND ch.request_symbol = c.symbol
),
docs AS (
  SELECT payload_id, json_valid(body) AS valid,
         CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.data') AS BIGINT) ELSE 0 END AS rows_read
  FROM history_payloads
),
final AS (
  SELECT e.*, CASE WHEN e.ledger_done THEN 'skipped' WHEN d.valid = false THEN 'failed' ELSE 'read' END AS outcome,
         COALESCE(d.rows_read, 0) AS rows_read
  FROM ents e LEFT JOIN docs d ON d.payload_id = e.payload_id
)
SELECT r.run_date, r.index_name AS "index", count(f.symbol) AS symbols_total,
       count(f.symbol) FILTER (WHERE f.outcome = 'skipped') AS symbols_skipped,
       count(f.symbol) FILTER (WHERE f.outcome = 'failed') AS symbols_failed,
       CAST(COALESCE(sum(CASE WHEN f.outcome = 'read' THEN f.rows_read ELSE 0 END), 0) AS BIGINT) AS rows_read,
       CAST(0 AS BIGINT) AS rows_written, CAST(0 AS BIGINT) AS rows_stored,
       CASE WHEN count(f.symbol) = 0 THEN 'failed' WHEN count(f.symbol) FILTER (WHERE f.outcome = 'failed') > 0 THEN 'partial' ELSE 'success' END AS status
FROM runs r LEFT JOIN final f ON f.run_date = r.run_date AND f.index_name = r.index_name
GROUP BY r.run_date, r.index_name
