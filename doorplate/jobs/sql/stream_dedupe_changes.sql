SELECT DISTINCT issued_at, line
FROM change_lines
