SELECT table_name, column_name, count(is_cell) AS row_count,
       count(is_cell) - count(text) AS null_count, count(DISTINCT text) AS distinct_count,
       if(column_type = 'VARCHAR', count(*) FILTER (trim(text, ' ') = ''), NULL) AS blank_count,
       if(column_type = 'VARCHAR', max(length(text)), NULL)::INTEGER AS max_length
FROM (
    SELECT 'blpu' AS table_name, column_name, column_type, text, is_cell
    FROM (DESCRIBE blpu)
    LEFT JOIN (SELECT *, true AS is_cell FROM (SELECT COLUMNS(*)::VARCHAR FROM blpu)
               UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))) USING (column_name)
    UNION ALL
    SELECT 'lpi' AS table_name, column_name, column_type, text, is_cell
    FROM (DESCRIBE lpi)
    LEFT JOIN (SELECT *, true AS is_cell FROM (SELECT COLUMNS(*)::VARCHAR FROM lpi)
               UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))) USING (column_name)
    UNION ALL
    SELECT 'street_descriptor' AS table_name, column_name, column_type, text, is_cell
    FROM (DESCRIBE street_descriptor)
    LEFT JOIN (SELECT *, true AS is_cell FROM (SELECT COLUMNS(*)::VARCHAR FROM street_descriptor)
               UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))) USING (column_name)
    UNION ALL
    SELECT 'organisation' AS table_name, column_name, column_type, text, is_cell
    FROM (DESCRIBE organisation)
    LEFT JOIN (SELECT *, true AS is_cell FROM (SELECT COLUMNS(*)::VARCHAR FROM organisation)
               UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))) USING (column_name)
    UNION ALL
    SELECT 'delivery_point' AS table_name, column_name, column_type, text, is_cell
    FROM (DESCRIBE delivery_point)
    LEFT JOIN (SELECT *, true AS is_cell FROM (SELECT COLUMNS(*)::VARCHAR FROM delivery_point)
               UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))) USING (column_name)
    UNION ALL
    SELECT 'classification' AS table_name, column_name, column_type, text, is_cell
    FROM (DESCRIBE classification)
    LEFT JOIN (SELECT *, true AS is_cell FROM (SELECT COLUMNS(*)::VARCHAR FROM classification)
               UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))) USING (column_name)
)
GROUP BY table_name, column_name, column_type
