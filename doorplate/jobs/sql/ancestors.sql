-- Each property with itself and with every id above it. A loop is left before its first repeat.
WITH RECURSIVE parent AS (
    SELECT uprn, min(parent_uprn) AS parent_uprn FROM blpu WHERE uprn IS NOT NULL GROUP BY uprn
), walk AS (
    SELECT uprn, uprn AS ancestor, [uprn] AS path FROM parent
    UNION ALL
    SELECT w.uprn, p.parent_uprn, list_append(path, p.parent_uprn)
    FROM walk w JOIN parent p ON p.uprn = w.ancestor
    WHERE NOT list_contains(path, p.parent_uprn)
)
SELECT w.uprn, ancestor, (len(path) - 1)::INTEGER AS distance, p.uprn IS NOT NULL AS is_property,
       p.parent_uprn IS NULL AS is_last
FROM walk w LEFT JOIN parent p ON p.uprn = w.ancestor
