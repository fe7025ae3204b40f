WITH moment AS (
    SELECT uprn, issued_at, count(DISTINCT delivered_line) AS changes,
           issued_at > lag(issued_at) OVER (PARTITION BY uprn ORDER BY issued_at) + INTERVAL 30 MINUTES
               AS after_pause
    FROM usable_changes
    WHERE uprn IS NOT NULL
    GROUP BY uprn, issued_at
)
SELECT uprn, min(issued_at) AS first_at, max(issued_at) AS last_at, sum(changes)::BIGINT AS changes
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY uprn ORDER BY issued_at) AS burst
      FROM moment)
GROUP BY uprn, burst
