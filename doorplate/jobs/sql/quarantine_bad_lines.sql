SELECT file_path, table_name, line, reason
FROM checked_lines
WHERE file_path IS NOT NULL AND reason IS NOT NULL
