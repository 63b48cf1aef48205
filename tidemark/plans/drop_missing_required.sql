-- Raw rows that have a symbol, a trading date and a close, all 19 columns.
SELECT symbol, series, date, open, high, low, prev_close, ltp, close, vwap, high_52w, low_52w,
       volume, value, no_of_trades, delivery_volume, pct_delivery, ingested_at, run_id
FROM raw_prices
WHERE symbol IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
