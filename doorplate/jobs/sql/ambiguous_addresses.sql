SELECT postcode_key, match_text, count(DISTINCT uprn) AS properties,
       count(DISTINCT uprn) FILTER (is_primary) AS primary_properties, min(uprn) AS first_uprn
FROM keyed_variants
WHERE postcode_key IS NOT NULL AND match_text IS NOT NULL
GROUP BY ALL
HAVING properties > 1
