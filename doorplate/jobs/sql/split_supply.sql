SELECT table_name, count(line) AS input_lines, count(reason) AS bad_lines,
       input_lines - bad_lines AS rows_written
FROM record_types
LEFT JOIN (SELECT * FROM checked_lines WHERE file_path IS NOT NULL) USING (table_name)
GROUP BY table_name
