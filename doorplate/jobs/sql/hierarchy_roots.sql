SELECT uprn, max(ancestor) FILTER (is_last) AS root_uprn, max(distance) FILTER (is_last) AS depth,
       CASE WHEN NOT bool_or(is_last) THEN 'cycle'
            WHEN bool_and(is_property) THEN 'rooted'
            ELSE 'dangling' END AS status
FROM ancestors
GROUP BY uprn
