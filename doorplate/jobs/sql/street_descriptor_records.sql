SELECT change_id, fields[1]::INTEGER AS record_identifier, fields[2] AS change_type,
       fields[3]::BIGINT AS pro_order, fields[4]::BIGINT AS usrn, fields[5] AS street_description,
       fields[6] AS locality, fields[7] AS town_name, fields[8] AS administrative_area,
       fields[9] AS language, fields[10]::DATE AS start_date, fields[11]::DATE AS end_date,
       fields[12]::DATE AS last_update_date, fields[13]::DATE AS entry_date
FROM checked_lines
WHERE table_name = 'street_descriptor' AND reason IS NULL
