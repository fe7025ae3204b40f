SELECT request_id, ['unmatched', 'matched', 'ambiguous'][least(count(DISTINCT v.uprn), 2) + 1] AS status,
       count(DISTINCT v.uprn) AS candidates, if(candidates = 1, min(v.uprn), NULL) AS uprn
FROM keyed_requests
LEFT JOIN keyed_variants v USING (postcode_key, match_text)
GROUP BY request_id
