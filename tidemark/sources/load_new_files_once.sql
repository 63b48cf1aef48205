-- Lake files whose exact version no earlier load took.
SELECT * FROM lake_files f
WHERE NOT EXISTS (SELECT 1 FROM load_history h WHERE h.file_path = f.file_path AND h.size_bytes = f.size_bytes AND h.modified_at = f.modified_at)
