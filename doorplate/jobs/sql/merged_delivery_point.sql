WITH changed AS (
    SELECT * EXCLUDE (change_id) FROM delivery_point_records SEMI JOIN latest_changes USING (change_id)
)
SELECT * FROM changed WHERE change_type <> 'D'
UNION ALL BY NAME
SELECT * FROM delivery_point ANTI JOIN changed USING (udprn)
