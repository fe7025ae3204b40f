SELECT change_id, fields[1]::INTEGER AS record_identifier, fields[2] AS change_type,
       fields[3]::BIGINT AS pro_order, fields[4]::BIGINT AS uprn, fields[5]::BIGINT AS udprn,
       fields[6] AS organisation_name, fields[7] AS department_name, fields[8] AS sub_building_name,
       fields[9] AS building_name, fields[10]::INTEGER AS building_number,
       fields[11] AS dependent_thoroughfare, fields[12] AS thoroughfare,
       fields[13] AS double_dependent_locality, fields[14] AS dependent_locality,
       fields[15] AS post_town, fields[16] AS postcode, fields[17] AS postcode_type,
       fields[18] AS delivery_point_suffix, fields[19] AS welsh_dependent_thoroughfare,
       fields[20] AS welsh_thoroughfare, fields[21] AS welsh_double_dependent_locality,
       fields[22] AS welsh_dependent_locality, fields[23] AS welsh_post_town,
       fields[24] AS po_box_number, fields[25]::DATE AS process_date,
       fields[26]::DATE AS start_date, fields[27]::DATE AS end_date,
       fields[28]::DATE AS last_update_date, fields[29]::DATE AS entry_date
FROM checked_lines
WHERE table_name = 'delivery_point' AND reason IS NULL
