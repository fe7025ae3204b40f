SELECT file_path, record_id, table_name, line
FROM routed_lines
WHERE file_path IS NOT NULL
