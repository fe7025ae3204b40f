SELECT *, fields[2] AS change_type, try_cast(fields[3] AS BIGINT) AS pro_order,
       if(table_name = 'street_descriptor', NULL, try_cast(fields[4] AS BIGINT)) AS uprn,
       CASE WHEN table_name = 'blpu' THEN uprn::VARCHAR
            WHEN table_name = 'street_descriptor' THEN try_cast(fields[4] AS BIGINT) || '/' || fields[9]
            WHEN table_name = 'delivery_point' THEN try_cast(fields[5] AS BIGINT)::VARCHAR
            WHEN table_name IN ('lpi', 'organisation', 'classification') THEN fields[5]
       END AS record_key
FROM checked_lines
WHERE change_id IS NOT NULL AND reason IS NULL
  AND change_type IN ('I', 'U', 'D') AND record_key IS NOT NULL
