WITH RECURSIVE link AS (
    SELECT DISTINCT unnest([uprn, s.successor]) AS a, unnest([s.successor, uprn]) AS b
    FROM successor s
    WHERE uprn <> s.successor
), reach AS (
    SELECT a, b FROM link
    UNION
    SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b
)
SELECT a AS uprn, min(b) AS group_id, count(*) AS group_size
FROM reach
GROUP BY a
