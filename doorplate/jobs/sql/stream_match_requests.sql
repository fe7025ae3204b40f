SELECT m.*, address_concat AS primary_address, classification_code
FROM match_requests_exact m
LEFT JOIN primary_rows USING (uprn)
