SELECT version_id, listing IS NOT NULL AS readable, listing ->> '$.dataPackage.name' AS package_name,
       listing ->> 'createdOn' AS created_on, listing ->> 'supplyType' AS supply_type,
       listing ->> 'format' AS format, count(position)::INTEGER AS files,
       coalesce(sum(listed_size), 0)::BIGINT AS listed_bytes
FROM (SELECT version_id, try_cast(manifest AS JSON) AS listing FROM supply_manifests)
LEFT JOIN checksum_audit USING (version_id)
GROUP BY ALL
