SELECT DISTINCT ON (uprn) uprn, classification_code, class_scheme
FROM classification
WHERE uprn IS NOT NULL
ORDER BY uprn, class_scheme IS DISTINCT FROM 'Premium Classification Scheme',
         coalesce(end_date, DATE '9999-12-31') DESC,
         coalesce(last_update_date, DATE '0001-01-01') DESC,
         classification_code NULLS LAST, class_scheme NULLS LAST
