-- The dimension's keys stamped with one build time and invocation id.
WITH stg AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, trim(series, ' ') AS series, date AS price_date,
         open AS open_price, high AS high_price, low AS low_price, close AS close_price,
         vwap, volume, delivery_volume, pct_delivery, no_of_trades, value AS traded_value,
         ingested_at, run_id
  FROM raw_prices
  WHERE symbol IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
)
SELECT symbol, md5(symbol) AS stock_key, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS updated_at, 'build-2025-01-01' AS invocation_id
FROM (SELECT DISTINCT symbol FROM stg)
