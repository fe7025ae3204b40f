WITH changed AS (
    SELECT * EXCLUDE (change_id) FROM organisation_records SEMI JOIN latest_changes USING (change_id)
)
SELECT * FROM changed WHERE change_type <> 'D'
UNION ALL BY NAME
SELECT * FROM organisation ANTI JOIN changed USING (org_key)
