SELECT file_path, table_name, fields
FROM checked_lines
WHERE file_path IS NOT NULL AND reason IS NULL
