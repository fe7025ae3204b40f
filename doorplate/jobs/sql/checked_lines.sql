WITH cut AS (
    SELECT *, regexp_extract_all(line || ',', '( *"(?:[^"]|"")*"| *[^", ][^,]*| *),', 1) AS pieces
    FROM routed_lines
), unquoted AS (
    SELECT *, array_to_string(pieces, ',') IS NOT DISTINCT FROM line AS well_quoted,
           [nullif(if(starts_with(ltrim(p, ' '), '"'), replace(ltrim(p, ' ')[2:-2], '""', '"'), p), '')
            FOR p IN pieces] AS fields
    FROM cut
)
SELECT *,
       CASE WHEN NOT well_quoted OR len(fields) <> length(kinds) THEN 'shape'
            WHEN NOT list_bool_and(list_transform(fields, lambda x, i: x IS NULL OR CASE kinds[i]
                WHEN 'h' THEN x SIMILAR TO '[+-]?[0-9]+' AND try_cast(x AS SMALLINT) IS NOT NULL
                WHEN 'i' THEN x SIMILAR TO '[+-]?[0-9]+' AND try_cast(x AS INTEGER) IS NOT NULL
                WHEN 'l' THEN x SIMILAR TO '[+-]?[0-9]+' AND try_cast(x AS BIGINT) IS NOT NULL
                WHEN 'f' THEN x SIMILAR TO '[0-9.eE+-]+' AND coalesce(isfinite(try_cast(x AS DOUBLE)), false)
                WHEN 'd' THEN x SIMILAR TO '\d{4}-\d\d-\d\d' AND x >= '0001'
                              AND try_cast(x AS DATE) IS NOT NULL
                WHEN 't' THEN x SIMILAR TO '\d\d:[0-5]\d:[0-5]\d' AND x < '24'
                ELSE true END)) THEN 'value'
       END AS reason
FROM unquoted
