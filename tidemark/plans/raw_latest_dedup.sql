-- Newest staged row per (symbol, series, trading date): latest ingested_at, then run_id.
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
)
SELECT * FROM latest
