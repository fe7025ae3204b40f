SELECT table_name, record_key, sum(copies)::BIGINT AS row_count, count(*) AS versions
FROM (
    SELECT 'blpu' AS table_name, uprn::VARCHAR AS record_key, copies
    FROM (SELECT *, count(*) AS copies FROM blpu GROUP BY ALL)
    UNION ALL
    SELECT 'lpi' AS table_name, lpi_key::VARCHAR AS record_key, copies
    FROM (SELECT *, count(*) AS copies FROM lpi GROUP BY ALL)
    UNION ALL
    SELECT 'delivery_point' AS table_name, udprn::VARCHAR AS record_key, copies
    FROM (SELECT *, count(*) AS copies FROM delivery_point GROUP BY ALL)
    UNION ALL
    SELECT 'organisation' AS table_name, org_key::VARCHAR AS record_key, copies
    FROM (SELECT *, count(*) AS copies FROM organisation GROUP BY ALL)
    UNION ALL
    SELECT 'classification' AS table_name, class_key::VARCHAR AS record_key, copies
    FROM (SELECT *, count(*) AS copies FROM classification GROUP BY ALL)
    UNION ALL
    SELECT 'successor' AS table_name, succ_key::VARCHAR AS record_key, copies
    FROM (SELECT *, count(*) AS copies FROM successor GROUP BY ALL)
)
WHERE record_key IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
