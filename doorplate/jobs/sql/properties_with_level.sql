SELECT *,
       CASE WHEN parent_uprn IS NOT NULL THEN 'C'
            WHEN uprn IN (SELECT uprn FROM parent_keys) THEN 'P'
            ELSE 'S' END AS hierarchy_level
FROM blpu
WHERE uprn IS NOT NULL
