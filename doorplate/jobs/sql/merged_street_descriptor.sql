WITH changed AS (
    SELECT * EXCLUDE (change_id) FROM street_descriptor_records SEMI JOIN latest_changes USING (change_id)
)
SELECT * FROM changed WHERE change_type <> 'D'
UNION ALL BY NAME
SELECT * FROM street_descriptor ANTI JOIN changed USING (usrn, language)
