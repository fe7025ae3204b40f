SELECT *,
       nullif(upper(regexp_replace(postcode, '[^A-Za-z0-9]', '', 'g')), '') AS postcode_key,
       regexp_extract_all(upper(translate(address_text, '''' || chr(8217), '')), '[\pL\pM\pN]+')
           AS tokens,
       nullif(array_to_string(tokens, ' '), '') AS match_text
FROM address_requests
