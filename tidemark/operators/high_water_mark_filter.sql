-- Enriched rows later than the newest date of the target built from loads before the cut-off.
WITH before AS (SELECT * FROM raw_prices WHERE ingested_at < (SELECT max(ingested_at) - INTERVAL 30 DAY FROM raw_prices)),
n_stg AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, trim(series, ' ') AS series, date AS price_date,
         open AS open_price, high AS high_price, low AS low_price, close AS close_price,
         vwap, volume, delivery_volume, pct_delivery, no_of_trades, value AS traded_value,
         ingested_at, run_id
  FROM raw_prices
  WHERE symbol IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
),
n_latest AS (
  SELECT * FROM n_stg
  QUALIFY row_number() OVER (
    PARTITION BY symbol, series, price_date
    ORDER BY ingested_at DESC, run_id DESC, close_price DESC, open_price DESC NULLS LAST, high_price DESC NULLS LAST,
             low_price DESC NULLS LAST, close_price DESC NULLS LAST, vwap DESC NULLS LAST,
             volume DESC NULLS LAST, delivery_volume DESC NULLS LAST, pct_delivery DESC NULLS LAST,
             no_of_trades DESC NULLS LAST, traded_value DESC NULLS LAST) = 1
),
n_eq AS (
  SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY price_date) AS prev_close_price
  FROM n_latest WHERE series = 'EQ'
),
n_enriched AS (
  SELECT symbol, series, price_date,
         CAST(year(price_date) AS INTEGER) AS price_year, CAST(month(price_date) AS INTEGER) AS price_month,
         open_price, high_price, low_price, close_price, vwap, volume, delivery_volume, pct_delivery,
         no_of_trades, traded_value, prev_close_price,
         CASE WHEN prev_close_price <> 0 AND close_price IS NOT NULL
              THEN round((close_price - prev_close_price) / prev_close_price * 100, 4) END AS daily_return_pct,
         high_price - low_price AS intraday_range,
         ingested_at, run_id
  FROM n_eq
),
n_fact AS (
  SELECT md5(symbol || '-' || CAST(price_date AS VARCHAR)) AS price_key, symbol, price_date, price_year, price_month,
         open_price, high_price, low_price, close_price, vwap, volume, delivery_volume, pct_delivery,
         no_of_trades, traded_value, daily_return_pct, intraday_range, prev_close_price, ingested_at, run_id
  FROM n_enriched
),
t_stg AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, trim(series, ' ') AS series, date AS price_date,
         open AS open_price, high AS high_price, low AS low_price, close AS close_price,
         vwap, volume, delivery_volume, pct_delivery, no_of_trades, value AS traded_value,
         ingested_at, run_id
  FROM before
  WHERE symbol IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
),
t_latest AS (
  SELECT * FROM t_stg
  QUALIFY row_number() OVER (
    PARTITION BY symbol, series, price_date
    ORDER BY ingested_at DESC, run_id DESC, close_price DESC, open_price DESC NULLS LAST, high_price DESC NULLS LAST,
             low_price DESC NULLS LAST, close_price DESC NULLS LAST, vwap DESC NULLS LAST,
             volume DESC NULLS LAST, delivery_volume DESC NULLS LAST, pct_delivery DESC NULLS LAST,
             no_of_trades DESC NULLS LAST, traded_value DESC NULLS LAST) = 1
),
t_eq AS (
  SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY price_date) AS prev_close_price
  FROM t_latest WHERE series = 'EQ'
),
t_enriched AS (
  SELECT symbol, series, price_date,
         CAST(year(price_date) AS INTEGER) AS price_year, CAST(month(price_date) AS INTEGER) AS price_month,
         open_price, high_price, low_price, close_price, vwap, volume, delivery_volume, pct_delivery,
         no_of_trades, traded_value, prev_close_price,
         CASE WHEN prev_close_price <> 0 AND close_price IS NOT NULL
              THEN round((close_price - prev_close_price) / prev_close_price * 100, 4) END AS daily_return_pct,
         high_price - low_price AS intraday_range,
         ingested_at, run_id
  FROM t_eq
),
t_fact AS (
  SELECT md5(symbol || '-' || CAST(price_date AS VARCHAR)) AS price_key, symbol, price_date, price_year, price_month,
         open_price, high_price, low_price, close_price, vwap, volume, delivery_volume, pct_delivery,
         no_of_trades, traded_value, daily_return_pct, intraday_range, prev_close_price, ingested_at, run_id
  FROM t_enriched
)
SELECT * FROM n_enriched WHERE price_date > (SELECT max(price_date) FROM t_fact)
