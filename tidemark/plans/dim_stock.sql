-- The stock dimension: one row per staged symbol, empty attributes, one build time.
WITH stg AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, trim(series, ' ') AS series, date AS price_date,
         open AS open_price, high AS high_price, low AS low_price, close AS close_price,
         vwap, volume, delivery_volume, pct_delivery, no_of_trades, value AS traded_value,
         ingested_at, run_id
  FROM raw_prices
  WHERE symbol IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
)
SELECT md5(symbol) AS stock_key, symbol, CAST(NULL AS VARCHAR) AS sector, CAST(NULL AS VARCHAR) AS industry,
       CAST(NULL AS VARCHAR) AS isin, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS dbt_created_at
FROM (SELECT DISTINCT symbol FROM stg)
