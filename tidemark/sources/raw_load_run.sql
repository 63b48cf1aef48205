-- Files a load of the lake's newest run date takes.
SELECT * FROM lake_files f
WHERE run_date = (SELECT max(run_date) FROM lake_files)
  AND NOT EXISTS (SELECT 1 FROM load_history h WHERE h.file_path = f.file_path AND h.size_bytes = f.size_bytes AND h.modified_at = f.modified_at)
