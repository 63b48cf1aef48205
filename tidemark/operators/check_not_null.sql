-- NULL counts of the 15 declared not-null columns.
WITH stg AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, trim(series, ' ') AS series, date AS price_date,
         open AS open_price, high AS high_price, low AS low_price, close AS close_price,
         vwap, volume, delivery_volume, pct_delivery, no_of_trades, value AS traded_value,
         ingested_at, run_id
  FROM raw_prices
  WHERE symbol IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
),
latest AS (
  SELECT * FROM stg
  QUALIFY row_number() OVER (
    PARTITION BY symbol, series, price_date
    ORDER BY ingested_at DESC, run_id DESC, close_price DESC, open_price DESC NULLS LAST, high_price DESC NULLS LAST,
             low_price DESC NULLS LAST, close_price DESC NULLS LAST, vwap DESC NULLS LAST,
             volume DESC NULLS LAST, delivery_volume DESC NULLS LAST, pct_delivery DESC NULLS LAST,
             no_of_trades DESC NULLS LAST, traded_value DESC NULLS LAST) = 1
),
eq AS (
  SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY price_date) AS prev_close_price
  FROM latest WHERE series = 'EQ'
),
enriched AS (
  SELECT symbol, series, price_date,
         CAST(year(price_date) AS INTEGER) AS price_year, CAST(month(price_date) AS INTEGER) AS price_month,
         open_price, high_price, low_price, close_price, vwap, volume, delivery_volume, pct_delivery,
         no_of_trades, traded_value, prev_close_price,
         CASE WHEN prev_close_price <> 0 AND close_price IS NOT NULL
              THEN round((close_price - prev_close_price) / prev_close_price * 100, 4) END AS daily_return_pct,
         high_price - low_price AS intraday_range,
         ingested_at, run_id
  FROM eq
),
fact AS (
  SELECT md5(symbol || '-' || CAST(price_date AS VARCHAR)) AS price_key, symbol, price_date, price_year, price_month,
         open_price, high_price, low_price, close_price, vwap, volume, delivery_volume, pct_delivery,
         no_of_trades, traded_value, daily_return_pct, intraday_range, prev_close_price, ingested_at, run_id
  FROM enriched
),
dim AS (SELECT md5(symbol) AS stock_key, symbol FROM (SELECT DISTINCT symbol FROM stg)),
counts AS (
  SELECT 'raw' AS model, 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS null_rows FROM raw_prices
  UNION ALL SELECT 'raw', 'date', count(*) FILTER (WHERE date IS NULL) FROM raw_prices
  UNION ALL SELECT 'raw', 'close', count(*) FILTER (WHERE close IS NULL) FROM raw_prices
  UNION ALL SELECT 'raw', 'run_id', count(*) FILTER (WHERE run_id IS NULL) FROM raw_prices
  UNION ALL SELECT 'staging', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM stg
  UNION ALL SELECT 'staging', 'price_date', count(*) FILTER (WHERE price_date IS NULL) FROM stg
  UNION ALL SELECT 'staging', 'close_price', count(*) FILTER (WHERE close_price IS NULL) FROM stg
  UNION ALL SELECT 'staging', 'run_id', count(*) FILTER (WHERE run_id IS NULL) FROM stg
  UNION ALL SELECT 'fact', 'price_key', count(*) FILTER (WHERE price_key IS NULL) FROM fact
  UNION ALL SELECT 'fact', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM fact
  UNION ALL SELECT 'fact', 'price_date', count(*) FILTER (WHERE price_date IS NULL) FROM fact
  UNION ALL SELECT 'fact', 'close_price', count(*) FILTER (WHERE close_price IS NULL) FROM fact
  UNION ALL SELECT 'fact', 'run_id', count(*) FILTER (WHERE run_id IS NULL) FROM fact
  UNION ALL SELECT 'dimension', 'stock_key', count(*) FILTER (WHERE stock_key IS NULL) FROM dim
  UNION ALL SELECT 'dimension', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM dim
)
SELECT model, column_name, CAST(null_rows AS BIGINT) AS null_rows, null_rows = 0 AS passed FROM counts
