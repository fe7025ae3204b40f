WITH sound AS (
    SELECT record_id, fields, len(fields) AS width
    FROM checked_lines
    WHERE file_path IS NOT NULL AND well_quoted
), usual AS (
    SELECT DISTINCT ON (record_id) record_id, width
    FROM sound GROUP BY record_id, width ORDER BY record_id, count(*) DESC, width
), cell AS (
    SELECT record_id, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS x
    FROM sound JOIN usual USING (record_id, width)
)
SELECT record_id, position, count(x) AS filled,
       CASE WHEN filled = 0 THEN 'string'
            WHEN bool_and(x SIMILAR TO '-?\d{1,18}') THEN 'bigint'
            WHEN bool_and(x SIMILAR TO '-?\d+(\.\d+)?') THEN 'double'
            WHEN bool_and(x SIMILAR TO '\d{4}-\d\d-\d\d' AND x >= '0001')
                 AND count(try_cast(x AS DATE)) = filled THEN 'date'
            WHEN bool_and(x SIMILAR TO '\d\d:[0-5]\d:[0-5]\d' AND x < '24') THEN 'time'
            ELSE 'string' END AS inferred_type
FROM cell
GROUP BY record_id, position
