WITH changed AS (
    SELECT * EXCLUDE (change_id) FROM lpi_records SEMI JOIN latest_changes USING (change_id)
)
SELECT * FROM changed WHERE change_type <> 'D'
UNION ALL BY NAME
SELECT * FROM lpi ANTI JOIN changed USING (lpi_key)
