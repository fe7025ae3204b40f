SELECT listed.*, md5(payload) AS actual_md5,
       CASE WHEN payload IS NULL THEN 'missing'
            WHEN listed_md5 IS NULL OR listed_md5 = '' THEN 'unverified'
            WHEN listed_md5 = actual_md5 THEN 'match'
            ELSE 'mismatch' END AS status
FROM (SELECT version_id, position, coalesce(entry ->> 'fileName', 'unknown') AS file_name,
             coalesce(entry ->> 'url', '') AS url,
             coalesce(try_cast(entry ->> 'size' AS BIGINT), 0) AS listed_size,
             entry ->> 'md5' AS listed_md5
      FROM manifest_entries) listed
LEFT JOIN supply_files USING (file_name)
