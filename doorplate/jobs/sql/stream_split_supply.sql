SELECT table_name, rows_written, bad_lines
FROM split_supply
