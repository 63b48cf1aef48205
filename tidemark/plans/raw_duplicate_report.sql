-- Repetition in the raw table per normalised symbol.
WITH base AS (
  SELECT *, upper(trim(symbol, ' ')) AS nsym FROM raw_prices
  WHERE symbol IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
),
copies AS (
  SELECT nsym, symbol, series, date, open, high, low, prev_close, ltp, close, vwap, high_52w, low_52w,
         volume, value, no_of_trades, delivery_volume, pct_delivery, ingested_at, run_id, count(*) AS n
  FROM base
  GROUP BY ALL
)
SELECT nsym AS symbol, CAST(sum(n) AS BIGINT) AS rows,
       count(DISTINCT (trim(series, ' '), date)) AS distinct_days,
       CAST(sum(n) - count(*) AS BIGINT) AS exact_duplicates,
       count(DISTINCT run_id) AS loads
FROM copies GROUP BY nsym
