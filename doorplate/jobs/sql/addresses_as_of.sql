SELECT DISTINCT ON (uprn) uprn, base_address, postcode, logical_status, start_date, end_date
FROM ranked_addresses
WHERE (start_date IS NULL OR start_date <= DATE '2015-06-30')
  AND (end_date IS NULL OR end_date >= DATE '2015-06-30')
ORDER BY uprn, place, start_date NULLS LAST, end_date NULLS LAST
