SELECT * EXCLUDE (change_id)
FROM lpi_records
WHERE change_id IS NULL
