-- Type-2 history replayed from all batches; absent symbols keep their version.
WITH rws AS (SELECT DISTINCT observed_at, symbol, sector, industry, isin FROM stock_attributes),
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
  SELECT *, sum(CASE WHEN prev_t IS NULL OR sector IS DISTINCT FROM ps OR industry IS DISTINCT FROM pi OR isin IS DISTINCT FROM pn THEN 1 ELSE 0 END)
           OVER (PARTITION BY symbol ORDER BY observed_at ROWS UNBOUNDED PRECEDING) AS ver
  FROM m
),
g AS (
  SELECT symbol, ver, min(observed_at) AS valid_from, max(observed_at) AS last_t,
         arg_min(sector, observed_at) AS sector, arg_min(industry, observed_at) AS industry, arg_min(isin, observed_at) AS isin
  FROM v GROUP BY symbol, ver
),
versions AS (
  SELECT g.symbol, g.ver, g.sector, g.industry, g.isin, g.valid_from, g.last_t, lead(g.valid_from) OVER (PARTITION BY g.symbol ORDER BY g.ver) AS valid_to
  FROM g JOIN cal c2 ON c2.observed_at = g.last_t
)
SELECT symbol, sector, industry, isin, valid_from AS record_loaded_at,
       md5(symbol || '|' || CAST(epoch_us(valid_from) AS VARCHAR)) AS dbt_scd_id,
       valid_from AS dbt_updated_at, valid_from AS dbt_valid_from, valid_to AS dbt_valid_to
FROM versions
