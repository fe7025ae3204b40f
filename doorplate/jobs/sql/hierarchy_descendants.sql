SELECT ancestor AS uprn, count(*) FILTER (distance = 1) AS children, count(*) AS descendants,
       max(distance) AS height
FROM ancestors
WHERE distance > 0 AND is_property
GROUP BY ancestor
