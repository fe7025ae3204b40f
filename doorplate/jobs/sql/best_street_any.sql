SELECT usrn, language, street_description, locality, town_name
FROM street_descriptor
WHERE usrn IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY usrn
    ORDER BY coalesce(end_date, DATE '9999-12-31') DESC,
             coalesce(last_update_date, DATE '0001-01-01') DESC,
             street_description NULLS LAST, locality NULLS LAST, town_name NULLS LAST,
             language NULLS LAST) = 1
