-- Staged rows whose close lies outside 0.01 to 1,000,000 (NULL passes, NaN fails).
WITH stg AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, trim(series, ' ') AS series, date AS price_date,
         open AS open_price, high AS high_price, low AS low_price, close AS close_price,
         vwap, volume, delivery_volume, pct_delivery, no_of_trades, value AS traded_value,
         ingested_at, run_id
  FROM raw_prices
  WHERE symbol IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
)
SELECT * FROM stg WHERE NOT (close_price BETWEEN 0.01 AND 1000000)
