WITH owned AS (
    SELECT 'blpu' AS table_name, uprn, parent_uprn FROM blpu
    UNION ALL SELECT 'lpi', uprn, NULL FROM lpi
    UNION ALL SELECT 'delivery_point', uprn, NULL FROM delivery_point
    UNION ALL SELECT 'organisation', uprn, NULL FROM organisation
    UNION ALL SELECT 'classification', uprn, NULL FROM classification
    UNION ALL SELECT 'flatfile', uprn, NULL FROM build_flatfile
), member AS (
    SELECT DISTINCT o.uprn, coalesce(local_custodian_code::VARCHAR, 'UNKNOWN') AS authority
    FROM owned o
    LEFT JOIN blpu b ON b.uprn = o.uprn AND local_custodian_code IS NOT NULL
    WHERE o.uprn IS NOT NULL
), packed AS (
    SELECT DISTINCT authority, table_name, number
    FROM (SELECT table_name, row_number() OVER () AS number, unnest([uprn, parent_uprn]) AS uprn FROM owned)
    JOIN member USING (uprn)
    UNION ALL
    SELECT authority, 'street_descriptor', 0
    FROM street_descriptor
    JOIN (SELECT DISTINCT usrn, authority FROM lpi JOIN member USING (uprn)) USING (usrn)
    UNION ALL
    SELECT authority, unnest(['blpu', 'lpi', 'delivery_point', 'organisation', 'classification',
                              'street_descriptor', 'flatfile']), NULL
    FROM member
)
SELECT authority, table_name, count(number) AS rows_written
FROM packed
GROUP BY ALL
