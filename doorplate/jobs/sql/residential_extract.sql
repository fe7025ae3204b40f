SELECT * EXCLUDE (postcode_key, tokens, match_text),
       if(length(postcode_key) BETWEEN 5 AND 7, postcode_key[:-4], 'UNKNOWN') AS district
FROM keyed_variants
WHERE starts_with(classification_code, 'R')
