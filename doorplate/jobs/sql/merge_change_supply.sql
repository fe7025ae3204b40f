WITH stored AS (
    SELECT table_name, record_key, count(*) AS copies
    FROM (SELECT 'blpu' AS table_name, uprn::VARCHAR AS record_key FROM blpu
          UNION ALL SELECT 'lpi', lpi_key FROM lpi
          UNION ALL SELECT 'street_descriptor', usrn || '/' || language FROM street_descriptor
          UNION ALL SELECT 'delivery_point', udprn::VARCHAR FROM delivery_point
          UNION ALL SELECT 'organisation', org_key FROM organisation
          UNION ALL SELECT 'classification', class_key FROM classification)
    GROUP BY ALL
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS rows_before,
       count(*) FILTER (change_type <> 'D' AND copies IS NULL) AS inserted,
       count(*) FILTER (change_type <> 'D' AND copies > 0) AS replaced,
       count(*) FILTER (change_type = 'D' AND copies > 0) AS deleted,
       count(*) FILTER (change_type = 'D' AND copies IS NULL) AS unmatched_deletes,
       (coalesce(sum(copies) FILTER (change_type IS NULL), 0) + inserted + replaced)::BIGINT
           AS rows_after
FROM stored FULL JOIN latest_changes USING (table_name, record_key)
RIGHT JOIN record_types USING (table_name)
WHERE record_id IN ('15', '21', '24', '28', '31', '32')
GROUP BY table_name
