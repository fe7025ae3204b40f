SELECT version_id, (generate_subscripts(entries, 1) - 1)::INTEGER AS position, unnest(entries) AS entry
FROM (SELECT version_id, json_extract(try_cast(manifest AS JSON), '$.downloads[*]') AS entries
      FROM supply_manifests)
