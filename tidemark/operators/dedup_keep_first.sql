-- First record per (symbol as written, date) in each payload, with counts.
WITH docs AS (
  SELECT payload_id, run_date, index_name, request_symbol, landed_at, body, json_valid(body) AS valid,
         CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.data') AS BIGINT) ELSE 0 END AS rows_read
  FROM history_payloads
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
ranked AS (
  SELECT payload_id, position, symbol, date,
         row_number() OVER (PARTITION BY payload_id, symbol, date ORDER BY position) AS rn,
         count(*) OVER (PARTITION BY payload_id) AS records_before
  FROM mapped
)
SELECT payload_id, position, symbol, date, records_before,
       count(*) OVER (PARTITION BY payload_id) AS records_after
FROM ranked WHERE rn = 1
