-- Unknown keys and never-present mapped keys per landed document.
WITH recs AS (
  SELECT payload_id, unnest(json_extract(body, '$.data[*]')) AS r
  FROM history_payloads WHERE json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
),
keys AS (
  SELECT payload_id, list_distinct(flatten(list(json_keys(r)))) AS ks FROM recs GROUP BY payload_id
),
drift AS (
  SELECT payload_id,
         list_sort(list_filter(ks, lambda k: NOT list_contains(['CH_SYMBOL', 'symbol', 'CH_SERIES', 'series', 'CH_TIMESTAMP', 'mTIMESTAMP', 'CH_OPENING_PRICE', 'CH_TRADE_HIGH_PRICE', 'CH_TRADE_LOW_PRICE', 'CH_PREVIOUS_CLS_PRICE', 'CH_LAST_TRADED_PRICE', 'CH_CLOSING_PRICE', 'VWAP', 'CH_52WEEK_HIGH_PRICE', 'CH_52WEEK_LOW_PRICE', 'CH_TOT_TRADED_QTY', 'CH_TOT_TRADED_VAL', 'CH_TOTAL_TRADES', 'COP_DELIV_QTY', 'COP_DELIV_PERC'], k))) AS unknown_keys,
         list_sort(list_filter([CASE WHEN NOT (list_contains(ks, 'CH_SYMBOL') OR list_contains(ks, 'symbol')) THEN 'CH_SYMBOL' END, CASE WHEN NOT (list_contains(ks, 'CH_SERIES') OR list_contains(ks, 'series')) THEN 'CH_SERIES' END, CASE WHEN NOT (list_contains(ks, 'CH_TIMESTAMP') OR list_contains(ks, 'mTIMESTAMP')) THEN 'CH_TIMESTAMP' END, CASE WHEN NOT (list_contains(ks, 'CH_OPENING_PRICE')) THEN 'CH_OPENING_PRICE' END, CASE WHEN NOT (list_contains(ks, 'CH_TRADE_HIGH_PRICE')) THEN 'CH_TRADE_HIGH_PRICE' END, CASE WHEN NOT (list_contains(ks, 'CH_TRADE_LOW_PRICE')) THEN 'CH_TRADE_LOW_PRICE' END, CASE WHEN NOT (list_contains(ks, 'CH_PREVIOUS_CLS_PRICE')) THEN 'CH_PREVIOUS_CLS_PRICE' END, CASE WHEN NOT (list_contains(ks, 'CH_LAST_TRADED_PRICE')) THEN 'CH_LAST_TRADED_PRICE' END, CASE WHEN NOT (list_contains(ks, 'CH_CLOSING_PRICE')) THEN 'CH_CLOSING_PRICE' END, CASE WHEN NOT (list_contains(ks, 'VWAP')) THEN 'VWAP' END, CASE WHEN NOT (list_contains(ks, 'CH_52WEEK_HIGH_PRICE')) THEN 'CH_52WEEK_HIGH_PRICE' END, CASE WHEN NOT (list_contains(ks, 'CH_52WEEK_LOW_PRICE')) THEN 'CH_52WEEK_LOW_PRICE' END, CASE WHEN NOT (list_contains(ks, 'CH_TOT_TRADED_VAL')) THEN 'CH_TOT_TRADED_VAL' END, CASE WHEN NOT (list_contains(ks, 'COP_DELIV_PERC')) THEN 'COP_DELIV_PERC' END, CASE WHEN NOT (list_contains(ks, 'CH_TOT_TRADED_QTY')) THEN 'CH_TOT_TRADED_QTY' END, CASE WHEN NOT (list_contains(ks, 'CH_TOTAL_TRADES')) THEN 'CH_TOTAL_TRADES' END, CASE WHEN NOT (list_contains(ks, 'COP_DELIV_QTY')) THEN 'COP_DELIV_QTY' END], lambda k: k IS NOT NULL)) AS missing_keys
  FROM keys
)
SELECT payload_id, unknown_keys, missing_keys FROM drift WHERE len(unknown_keys) > 0 OR len(missing_keys) > 0
