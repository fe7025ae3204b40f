WITH link AS (
    SELECT DISTINCT fields[8] AS source, fields[6] AS cross_reference, fields[4]::BIGINT AS uprn
    FROM supplied_records
    WHERE table_name = 'application_cross_reference' AND fields[10] IS NULL
), address AS (
    SELECT DISTINCT ON (uprn) uprn, address_concat, postcode
    FROM volumes_to_flatfile
    WHERE is_primary
    ORDER BY uprn, address_concat
)
SELECT link.*, count(*) OVER (PARTITION BY source, cross_reference) AS shared_by, address_concat, postcode
FROM link LEFT JOIN address USING (uprn)
WHERE source IS NOT NULL AND cross_reference IS NOT NULL AND uprn IS NOT NULL
