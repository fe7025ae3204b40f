SELECT change_id, fields[1]::INTEGER AS record_identifier, fields[2] AS change_type,
       fields[3]::BIGINT AS pro_order, fields[4]::BIGINT AS uprn, fields[5] AS org_key,
       fields[6] AS organisation, fields[7] AS legal_name, fields[8]::DATE AS start_date,
       fields[9]::DATE AS end_date, fields[10]::DATE AS last_update_date,
       fields[11]::DATE AS entry_date
FROM checked_lines
WHERE table_name = 'organisation' AND reason IS NULL
