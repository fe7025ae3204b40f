WITH tiers AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS tier,
           unnest(['PRIMARY', 'LPI', 'ORGANISATION', 'DELIVERY_POINT', 'CUSTOM_LEVEL']) AS added
), subsets AS (
    SELECT v.*, unnest(range(if(is_primary, 1, tier), 6)) AS tier
    FROM keyed_variants v JOIN tiers ON added = source
), outcomes AS (
    SELECT tier, request_id, count(DISTINCT uprn) AS found, min(uprn) = min(confirmed_uprn) AS agrees
    FROM (SELECT *, unnest(range(1, 6)) AS tier FROM keyed_requests)
    LEFT JOIN subsets USING (tier, postcode_key, match_text)
    GROUP BY ALL
)
SELECT tiers.tier, added, count(*) FILTER (found = 1) AS matched,
       count(*) FILTER (found > 1) AS ambiguous, count(*) FILTER (found = 0) AS unmatched,
       count(agrees) FILTER (found = 1) AS checked, count(*) FILTER (found = 1 AND agrees) AS correct
FROM tiers LEFT JOIN outcomes ON outcomes.tier = tiers.tier
GROUP BY ALL
