WITH RECURSIVE link AS (
    SELECT DISTINCT x.uprn AS a, y.uprn AS b
    FROM keyed_variants x JOIN keyed_variants y USING (postcode_key, match_text)
    WHERE x.uprn <> y.uprn
), reach AS (
    SELECT a, b FROM link
    UNION
    SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b
)
SELECT a AS uprn, min(b) AS group_id, count(*) AS group_size
FROM reach
GROUP BY a
