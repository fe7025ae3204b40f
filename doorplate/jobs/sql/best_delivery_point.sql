SELECT DISTINCT ON (uprn) uprn, udprn
FROM delivery_point
WHERE uprn IS NOT NULL AND udprn IS NOT NULL
ORDER BY uprn, coalesce(end_date, DATE '9999-12-31') DESC,
         coalesce(last_update_date, DATE '0001-01-01') DESC, udprn
