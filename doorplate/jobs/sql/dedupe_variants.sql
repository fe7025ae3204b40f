SELECT * EXCLUDE (tidied, source_rank)
FROM winning_variants
WHERE NOT tidied
