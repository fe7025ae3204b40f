SELECT token, count(*) AS occurrences, count(DISTINCT (uprn, address_concat)) AS variants,
       count(DISTINCT uprn) AS properties, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT uprn, address_concat, unnest(tokens) AS token FROM keyed_variants)
GROUP BY token
