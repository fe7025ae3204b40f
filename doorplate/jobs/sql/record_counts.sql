SELECT record_id, table_name, count(line) AS lines
FROM record_types
LEFT JOIN route_records USING (record_id, table_name)
GROUP BY ALL
