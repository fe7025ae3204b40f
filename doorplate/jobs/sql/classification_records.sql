SELECT change_id, fields[1]::INTEGER AS record_identifier, fields[2] AS change_type,
       fields[3]::BIGINT AS pro_order, fields[4]::BIGINT AS uprn, fields[5] AS class_key,
       fields[6] AS classification_code, fields[7] AS class_scheme,
       fields[8]::DOUBLE AS scheme_version, fields[9]::DATE AS start_date,
       fields[10]::DATE AS end_date, fields[11]::DATE AS last_update_date,
       fields[12]::DATE AS entry_date
FROM checked_lines
WHERE table_name = 'classification' AND reason IS NULL
