-- Each fact row with the attribute version valid at 00:00 UTC of its trading date.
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
rws AS (SELECT DISTINCT observed_at, symbol, sector, industry, isin FROM stock_attributes),
cal AS (
  SELECT observed_at, lag(observed_at) OVER (ORDER BY observed_at) AS prev_batch,
         lead(observed_at) OVER (ORDER BY observed_at) AS next_batch
  FROM (SELECT DISTINCT observed_at FROM rws)
),
m AS (
  SELECT r.*, c.prev_batch,
         lag(r.observed_at) OVER w AS prev_t, lag(r.sector) OVER w AS ps,
         lag(r.industry) OVER w AS pi, lag(r.isin) OVER w AS pn
  FROM rws r JOIN cal c ON c.observed_at = r.observed_at
  WINDOW w AS (PARTITION BY r.symbol ORDER BY r.observed_at)
),
v AS (
  SELECT *, sum(CASE WHEN prev_t IS NULL OR sector IS DISTINCT FROM ps OR industry IS DISTINCT FROM pi OR isin IS DISTINCT FROM pn OR prev_t <> prev_batch THEN 1 ELSE 0 END)
           OVER (PARTITION BY symbol ORDER BY observed_at ROWS UNBOUNDED PRECEDING) AS ver
  FROM m
),
g AS (
  SELECT symbol, ver, min(observed_at) AS valid_from, max(observed_at) AS last_t,
         arg_min(sector, observed_at) AS sector, arg_min(industry, observed_at) AS industry, arg_min(isin, observed_at) AS isin
  FROM v GROUP BY symbol, ver
),
versions AS (
  SELECT g.symbol, g.ver, g.sector, g.industry, g.isin, g.valid_from, g.last_t, c2.next_batch AS valid_to
  FROM g JOIN cal c2 ON c2.observed_at = g.last_t
)
SELECT f.symbol, f.price_date, f.close_price, v.sector, v.industry, v.isin, v.symbol IS NOT NULL AS covered
FROM fact f LEFT JOIN versions v
  ON v.symbol = f.symbol AND v.valid_from <= CAST(f.price_date AS TIMESTAMP) AT TIME ZONE 'UTC'
 AND (v.valid_to IS NULL OR v.valid_to > CAST(f.price_date AS TIMESTAMP) AT TIME ZONE 'UTC')
