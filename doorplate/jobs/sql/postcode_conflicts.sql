SELECT DISTINCT uprn,
       nullif(upper(regexp_replace(postcode_locator, '[^A-Za-z0-9]', '', 'g')), '')
           AS property_postcode,
       nullif(upper(regexp_replace(postcode, '[^A-Za-z0-9]', '', 'g')), '') AS delivery_postcode
FROM blpu
JOIN delivery_point d USING (uprn)
WHERE d.end_date IS NULL AND property_postcode <> delivery_postcode
