SELECT * EXCLUDE (change_id)
FROM delivery_point_records
WHERE change_id IS NULL
