-- Every lake file's load state, plus history paths no longer in the lake.
WITH m AS (
  SELECT f.file_path, count(h.entry_id) AS matching_entries, CAST(COALESCE(sum(h.rows_loaded), 0) AS BIGINT) AS rows_loaded
  FROM lake_files f LEFT JOIN load_history h
    ON h.file_path = f.file_path AND h.size_bytes = f.size_bytes AND h.modified_at = f.modified_at
  GROUP BY f.file_path
)
SELECT f.file_path,
       CASE WHEN m.matching_entries >= 2 THEN 'loaded_twice' WHEN m.matching_entries = 1 THEN 'loaded'
            WHEN EXISTS (SELECT 1 FROM load_history h WHERE h.file_path = f.file_path) THEN 'stale' ELSE 'unloaded' END AS state,
       m.matching_entries, m.rows_loaded, f.row_count
FROM lake_files f JOIN m ON m.file_path = f.file_path
UNION ALL
SELECT DISTINCT h.file_path, 'orphan', CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(NULL AS BIGINT)
FROM load_history h WHERE NOT EXISTS (SELECT 1 FROM lake_files f WHERE f.file_path = h.file_path)
