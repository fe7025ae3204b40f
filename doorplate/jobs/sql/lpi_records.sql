SELECT change_id, fields[1]::INTEGER AS record_identifier, fields[2] AS change_type,
       fields[3]::BIGINT AS pro_order, fields[4]::BIGINT AS uprn, fields[5] AS lpi_key,
       fields[6] AS language, fields[7]::INTEGER AS logical_status, fields[8]::DATE AS start_date,
       fields[9]::DATE AS end_date, fields[10]::DATE AS last_update_date,
       fields[11]::DATE AS entry_date, fields[12]::INTEGER AS sao_start_number,
       fields[13] AS sao_start_suffix, fields[14]::INTEGER AS sao_end_number,
       fields[15] AS sao_end_suffix, fields[16] AS sao_text,
       fields[17]::INTEGER AS pao_start_number, fields[18] AS pao_start_suffix,
       fields[19]::INTEGER AS pao_end_number, fields[20] AS pao_end_suffix, fields[21] AS pao_text,
       fields[22]::BIGINT AS usrn, fields[23]::INTEGER AS usrn_match_indicator,
       fields[24] AS area_name, fields[25] AS level, fields[26] AS official_flag
FROM checked_lines
WHERE table_name = 'lpi' AND reason IS NULL
