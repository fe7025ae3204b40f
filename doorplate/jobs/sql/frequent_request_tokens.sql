SELECT token, count(*) AS occurrences
FROM (SELECT unnest(tokens) AS token FROM keyed_requests)
GROUP BY token
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
