SELECT *,
       sao_start_number || concat(sao_start_suffix, '-' || sao_end_number || concat(sao_end_suffix))
           AS sao_number,
       pao_start_number || concat(pao_start_suffix, '-' || pao_end_number || concat(pao_end_suffix))
           AS pao_number,
       trim(concat(sao_text, ' ', sao_number)) AS sao,
       trim(concat(pao_text, ' ', pao_number)) AS pao,
       [piece FOR piece IN [pao, street_description, locality, town_name] IF piece <> ''] AS pieces,
       trim(concat(array_to_string(pieces, ' '))) AS building_address,
       trim(concat(sao, ' ', array_to_string(pieces, ' '))) AS base_address
FROM addresses_with_street
