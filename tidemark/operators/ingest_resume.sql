-- Outcome of each distinct constituent of the newest landed run.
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
  SELECT r.run_date, r.index_name, c.position, c.symbol, ch.payload_id,
         COALESCE(l.status = 'done', false) AS ledger_done
  FROM runs r JOIN current c ON c.index_name = r.index_name AND c.run_date = r.run_date
  LEFT JOIN ledger l ON l.run_date = c.run_date AND l.symbol = c.symbol
  LEFT JOIN chosen ch ON ch.run_date = c.run_date AND ch.index_name = c.index_name AND ch.request_symbol = c.symbol
),
picked AS (
  SELECT h.payload_id, h.run_date, h.index_name, h.request_symbol, h.landed_at, h.body
  FROM history_payloads h WHERE h.payload_id IN (SELECT payload_id FROM ents WHERE NOT ledger_done)
),
docs AS (
  SELECT payload_id, run_date, index_name, request_symbol, landed_at, body, json_valid(body) AS valid,
         CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.data') AS BIGINT) ELSE 0 END AS rows_read
  FROM picked
),
recs0 AS (
  SELECT payload_id, run_date, index_name, request_symbol, landed_at, unnest(json_extract(body, '$.data[*]')) AS r,
         CAST(generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS INTEGER) AS position
  FROM docs WHERE valid AND json_type(body, '$.data') = 'ARRAY'
),
recs AS (
  SELECT payload_id, run_date, index_name, request_symbol, landed_at, position,
         r->>'CH_SYMBOL' AS "CH_SYMBOL",
         r->>'symbol' AS "symbol",
         r->>'CH_SERIES' AS "CH_SERIES",
         r->>'series' AS "series",
         r->>'CH_TIMESTAMP' AS "CH_TIMESTAMP",
         r->>'mTIMESTAMP' AS "mTIMESTAMP",
         r->>'CH_OPENING_PRICE' AS "CH_OPENING_PRICE",
         r->>'CH_TRADE_HIGH_PRICE' AS "CH_TRADE_HIGH_PRICE",
         r->>'CH_TRADE_LOW_PRICE' AS "CH_TRADE_LOW_PRICE",
         r->>'CH_PREVIOUS_CLS_PRICE' AS "CH_PREVIOUS_CLS_PRICE",
         r->>'CH_LAST_TRADED_PRICE' AS "CH_LAST_TRADED_PRICE",
         r->>'CH_CLOSING_PRICE' AS "CH_CLOSING_PRICE",
         r->>'VWAP' AS "VWAP",
         r->>'CH_52WEEK_HIGH_PRICE' AS "CH_52WEEK_HIGH_PRICE",
         r->>'CH_52WEEK_LOW_PRICE' AS "CH_52WEEK_LOW_PRICE",
         r->>'CH_TOT_TRADED_QTY' AS "CH_TOT_TRADED_QTY",
         r->>'CH_TOT_TRADED_VAL' AS "CH_TOT_TRADED_VAL",
         r->>'CH_TOTAL_TRADES' AS "CH_TOTAL_TRADES",
         r->>'COP_DELIV_QTY' AS "COP_DELIV_QTY",
         r->>'COP_DELIV_PERC' AS "COP_DELIV_PERC"
  FROM recs0
),
mapped AS (
  SELECT payload_id, run_date, index_name, request_symbol, landed_at, position,
         COALESCE(NULLIF("CH_SYMBOL", ''), "symbol") AS symbol,
         COALESCE(NULLIF("CH_SERIES", ''), "series") AS series,
         CAST(COALESCE(TRY_STRPTIME(COALESCE(NULLIF("CH_TIMESTAMP", ''), "mTIMESTAMP"), '%Y-%m-%d'), TRY_STRPTIME(COALESCE(NULLIF("CH_TIMESTAMP", ''), "mTIMESTAMP"), '%d-%b-%Y')) AS DATE) AS date,
         CASE WHEN regexp_full_match("CH_OPENING_PRICE", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim("CH_OPENING_PRICE") AS DOUBLE) END AS open,
         CASE WHEN regexp_full_match("CH_TRADE_HIGH_PRICE", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim("CH_TRADE_HIGH_PRICE") AS DOUBLE) END AS high,
         CASE WHEN regexp_full_match("CH_TRADE_LOW_PRICE", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim("CH_TRADE_LOW_PRICE") AS DOUBLE) END AS low,
         CASE WHEN regexp_full_match("CH_PREVIOUS_CLS_PRICE", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim("CH_PREVIOUS_CLS_PRICE") AS DOUBLE) END AS prev_close,
         CASE WHEN regexp_full_match("CH_LAST_TRADED_PRICE", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim("CH_LAST_TRADED_PRICE") AS DOUBLE) END AS ltp,
         CASE WHEN regexp_full_match("CH_CLOSING_PRICE", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim("CH_CLOSING_PRICE") AS DOUBLE) END AS close,
         CASE WHEN regexp_full_match("VWAP", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim("VWAP") AS DOUBLE) END AS vwap,
         CASE WHEN regexp_full_match("CH_52WEEK_HIGH_PRICE", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim("CH_52WEEK_HIGH_PRICE") AS DOUBLE) END AS high_52w,
         CASE WHEN regexp_full_match("CH_52WEEK_LOW_PRICE", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim("CH_52WEEK_LOW_PRICE") AS DOUBLE) END AS low_52w,
         CASE WHEN regexp_full_match("CH_TOT_TRADED_QTY", '\s*[+-]?\d+\s*') THEN TRY_CAST(trim("CH_TOT_TRADED_QTY") AS BIGINT) WHEN regexp_full_match("CH_TOT_TRADED_QTY", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(trim("CH_TOT_TRADED_QTY") AS DOUBLE)) AS BIGINT) END AS volume,
         CASE WHEN regexp_full_match("CH_TOT_TRADED_VAL", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim("CH_TOT_TRADED_VAL") AS DOUBLE) END AS value,
         CASE WHEN regexp_full_match("CH_TOTAL_TRADES", '\s*[+-]?\d+\s*') THEN TRY_CAST(trim("CH_TOTAL_TRADES") AS BIGINT) WHEN regexp_full_match("CH_TOTAL_TRADES", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(trim("CH_TOTAL_TRADES") AS DOUBLE)) AS BIGINT) END AS no_of_trades,
         CASE WHEN regexp_full_match("COP_DELIV_QTY", '\s*[+-]?\d+\s*') THEN TRY_CAST(trim("COP_DELIV_QTY") AS BIGINT) WHEN regexp_full_match("COP_DELIV_QTY", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(trim("COP_DELIV_QTY") AS DOUBLE)) AS BIGINT) END AS delivery_volume,
         CASE WHEN regexp_full_match("COP_DELIV_PERC", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim("COP_DELIV_PERC") AS DOUBLE) END AS pct_delivery,
         TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingested_at,
         'ingest-replay' AS run_id
  FROM recs
),
kept AS (
  SELECT * FROM mapped
  WHERE (date IS NULL OR date BETWEEN run_date - INTERVAL 365 DAY AND run_date)
  QUALIFY row_number() OVER (PARTITION BY payload_id, symbol, date ORDER BY position) = 1
),
flags AS (
  SELECT payload_id, count(*) AS rows_kept,
         count(*) FILTER (WHERE symbol IS NULL OR date IS NULL OR close IS NULL) AS n_missing,
         count(*) FILTER (WHERE symbol IS NOT NULL AND upper(trim(symbol, ' ')) <> request_symbol) AS n_mismatch
  FROM kept GROUP BY payload_id
),
verdicts AS (
  SELECT d.payload_id, d.run_date, d.index_name, d.request_symbol, d.rows_read,
         COALESCE(f.rows_kept, 0) AS rows_kept,
         CASE WHEN NOT d.valid THEN 'invalid_json' WHEN f.n_missing > 0 THEN 'missing_required'
              WHEN f.n_mismatch > 0 THEN 'symbol_mismatch' END AS reason,
         CASE WHEN NOT d.valid THEN 0 WHEN f.n_missing > 0 THEN f.n_missing WHEN f.n_mismatch > 0 THEN f.n_mismatch END AS bad_records
  FROM docs d LEFT JOIN flags f ON f.payload_id = d.payload_id
),
judged AS (
  SELECT *, CASE WHEN reason IS NOT NULL THEN 'failed' WHEN rows_kept = 0 THEN 'empty' ELSE 'written' END AS outcome
  FROM verdicts
),
resolved AS (
  SELECT e.*, COALESCE(j.outcome, 'empty') AS own, COALESCE(j.rows_read, 0) AS rows_read, COALESCE(j.rows_kept, 0) AS rows_kept
  FROM ents e LEFT JOIN judged j ON j.payload_id = e.payload_id
),
final AS (
  SELECT *, CASE WHEN ledger_done OR COALESCE(max(CASE WHEN own = 'written' THEN 1 ELSE 0 END) OVER (
              PARTITION BY run_date, index_name, symbol ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1
            THEN 'skipped' ELSE own END AS outcome
  FROM resolved
)
SELECT symbol, arg_min(outcome, position) AS outcome,
       CAST(CASE WHEN arg_min(outcome, position) = 'written' THEN arg_min(rows_kept, position) ELSE 0 END AS BIGINT) AS rows_stored
FROM final GROUP BY symbol
