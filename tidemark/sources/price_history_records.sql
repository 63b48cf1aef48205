-- One row per record of every landed history document, feed values as text.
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
)
SELECT payload_id, request_symbol, position, "CH_SYMBOL", "symbol", "CH_SERIES", "series", "CH_TIMESTAMP", "mTIMESTAMP", "CH_OPENING_PRICE", "CH_TRADE_HIGH_PRICE", "CH_TRADE_LOW_PRICE", "CH_PREVIOUS_CLS_PRICE", "CH_LAST_TRADED_PRICE", "CH_CLOSING_PRICE", "VWAP", "CH_52WEEK_HIGH_PRICE", "CH_52WEEK_LOW_PRICE", "CH_TOT_TRADED_QTY", "CH_TOT_TRADED_VAL", "CH_TOTAL_TRADES", "COP_DELIV_QTY", "COP_DELIV_PERC" FROM recs
