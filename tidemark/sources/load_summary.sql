-- Files and rows a load would take per run date, 0 when none.
WITH new AS (
  SELECT * FROM lake_files f
  WHERE NOT EXISTS (SELECT 1 FROM load_history h WHERE h.file_path = f.file_path AND h.size_bytes = f.size_bytes AND h.modified_at = f.modified_at)
)
SELECT d.run_date, count(n.file_path) AS files_loaded, CAST(COALESCE(sum(n.row_count), 0) AS BIGINT) AS rows_loaded
FROM (SELECT DISTINCT run_date FROM lake_files) d LEFT JOIN new n ON n.run_date = d.run_date
GROUP BY d.run_date
