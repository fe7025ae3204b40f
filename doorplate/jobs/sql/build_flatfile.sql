SELECT * EXCLUDE (tidied)
FROM enriched_variants
WHERE NOT tidied
