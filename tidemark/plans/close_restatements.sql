-- Equity days whose close differs between loads.
WITH stg AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, trim(series, ' ') AS series, date AS price_date,
         open AS open_price, high AS high_price, low AS low_price, close AS close_price,
         vwap, volume, delivery_volume, pct_delivery, no_of_trades, value AS traded_value,
         ingested_at, run_id
  FROM raw_prices
  WHERE symbol IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
)
SELECT symbol, price_date,
       arg_min(close_price, (ingested_at, run_id, close_price)) AS first_close,
       arg_max(close_price, (ingested_at, run_id, close_price)) AS latest_close,
       count(DISTINCT close_price) AS distinct_closes, count(DISTINCT run_id) AS loads
FROM stg WHERE series = 'EQ'
GROUP BY symbol, price_date
HAVING count(DISTINCT close_price) >= 2
