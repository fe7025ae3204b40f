WITH changed AS (
    SELECT * EXCLUDE (change_id) FROM classification_records SEMI JOIN latest_changes USING (change_id)
)
SELECT * FROM changed WHERE change_type <> 'D'
UNION ALL BY NAME
SELECT * FROM classification ANTI JOIN changed USING (class_key)
