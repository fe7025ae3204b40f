SELECT DISTINCT uprn, postcode, welsh_text AS raw_address
FROM envelope_texts
WHERE welsh_text NOT IN ('', english_text)
