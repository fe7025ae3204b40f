WITH renewed AS (
    SELECT DISTINCT ON (uprn) * FROM refresh_flatfile WHERE is_primary ORDER BY uprn, address_concat
), reached AS (
    SELECT request_id, confirmed_uprn, count(n.uprn) AS targets, if(targets = 1, min(n.uprn), NULL) AS target
    FROM address_requests
    LEFT JOIN resolve_successors s ON s.uprn = confirmed_uprn
    LEFT JOIN renewed n ON n.uprn = coalesce(final_uprn, confirmed_uprn)
    WHERE confirmed_uprn IS NOT NULL
    GROUP BY request_id, confirmed_uprn
)
SELECT request_id, confirmed_uprn,
       CASE WHEN targets = 0 THEN 'lost'
            WHEN targets > 1 THEN 'split'
            WHEN target <> confirmed_uprn THEN 'replaced'
            WHEN o.address_concat = n.address_concat AND o.postcode IS NOT DISTINCT FROM n.postcode
                THEN 'unchanged'
            ELSE 'readdressed' END AS status,
       targets, target AS uprn, n.address_concat AS primary_address, n.postcode
FROM reached
LEFT JOIN renewed n ON n.uprn = target
LEFT JOIN primary_rows o ON o.uprn = target
