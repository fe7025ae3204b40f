-- The lines of the volumes, which have a file_path, and of the change feed, which have a change_id.
SELECT *
FROM (SELECT * EXCLUDE (line), line AS delivered_line,
             regexp_replace(line, '^' || chr(65279), '') AS line
      FROM (SELECT * FROM supply_lines WHERE ends_with(file_path, '.csv')
            UNION ALL BY NAME
            SELECT * FROM change_lines))
JOIN record_types ON record_id = left(line, 2)
