SELECT * EXCLUDE (change_id)
FROM blpu_records
WHERE change_id IS NULL
