WITH RECURSIVE link AS (
    SELECT DISTINCT uprn, successor AS next FROM successor s WHERE uprn <> s.successor
), walk AS (
    SELECT uprn, next, [uprn] AS path FROM link
    UNION ALL
    SELECT w.uprn, l.next, list_append(path, l.uprn)
    FROM walk w JOIN link l ON l.uprn = w.next
    WHERE NOT list_contains(path, l.uprn)
)
SELECT uprn, next AS final_uprn, min(len(path))::INTEGER AS hops,
       EXISTS (SELECT 1 FROM blpu p WHERE p.uprn = next) AS is_known
FROM walk
WHERE next NOT IN (SELECT uprn FROM link)
GROUP BY uprn, next
