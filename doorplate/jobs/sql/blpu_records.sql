SELECT change_id, fields[1]::INTEGER AS record_identifier, fields[2] AS change_type,
       fields[3]::BIGINT AS pro_order, fields[4]::BIGINT AS uprn,
       fields[5]::INTEGER AS logical_status, fields[6] AS blpu_state,
       fields[7]::DATE AS blpu_state_date, fields[8]::BIGINT AS parent_uprn,
       fields[9]::DOUBLE AS x_coordinate, fields[10]::DOUBLE AS y_coordinate,
       fields[11]::DOUBLE AS latitude, fields[12]::DOUBLE AS longitude, fields[13]::SMALLINT AS rpc,
       fields[14]::INTEGER AS local_custodian_code, fields[15] AS country,
       fields[16]::DATE AS start_date, fields[17]::DATE AS end_date,
       fields[18]::DATE AS last_update_date, fields[19]::DATE AS entry_date,
       fields[20] AS postal_address_code, fields[21] AS postcode_locator,
       fields[22]::SMALLINT AS multi_occ_count
FROM checked_lines
WHERE table_name = 'blpu' AND reason IS NULL
