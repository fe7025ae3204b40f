WITH header AS (
    SELECT file_path, min(fields[5]::INTEGER) AS volume_number
    FROM supplied_records WHERE table_name = 'header' GROUP BY file_path
), trailer AS (
    SELECT file_path, max(fields[3]::BIGINT) AS claimed_records
    FROM supplied_records WHERE table_name = 'trailer' GROUP BY file_path
), volume AS (
    SELECT file_path, count(*) FILTER (record_id NOT IN ('10', '29', '99')) AS records
    FROM route_records GROUP BY file_path
)
SELECT file_path, volume_number, records, claimed_records,
       CASE WHEN header.file_path IS NULL THEN 'no_header'
            WHEN trailer.file_path IS NULL THEN 'no_trailer'
            WHEN claimed_records IS DISTINCT FROM records THEN 'count_differs'
            ELSE 'ok' END AS status
FROM volume LEFT JOIN header USING (file_path) LEFT JOIN trailer USING (file_path)
