-- Age of the newest load against the injected clock, graded pass, warn or error.
WITH n AS (SELECT max(ingested_at) AS newest FROM raw_prices),
a AS (SELECT newest, CAST((epoch_us(TIMESTAMPTZ '2024-11-01 00:00:00+00') - epoch_us(newest)) AS DOUBLE) / 3.6e9 AS age_hours FROM n)
SELECT newest, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 72 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a
