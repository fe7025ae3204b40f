WITH compared AS (
    SELECT request_id, [pair FOR pair IN list_zip(r.tokens, v.tokens) IF pair[1] <> pair[2]] AS pairs
    FROM keyed_requests r
    JOIN keyed_variants v ON v.uprn = r.confirmed_uprn AND len(v.tokens) = len(r.tokens)
    QUALIFY min(len(pairs)) OVER (PARTITION BY request_id) > 0
)
SELECT pairs[1][1] AS written, pairs[1][2] AS official, count(DISTINCT request_id) AS requests
FROM compared
WHERE len(pairs) = 1 AND NOT regexp_matches(written || official, '[0-9]')
GROUP BY ALL
