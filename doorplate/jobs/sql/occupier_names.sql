SELECT uprn, name_source, name_value, start_date, end_date, end_date IS NULL AS is_current
FROM (SELECT *, unnest(['ORGANISATION', 'LEGAL_NAME']) AS name_source,
                unnest([trim(organisation), trim(legal_name)]) AS name_value
      FROM organisation)
WHERE uprn IS NOT NULL AND name_value <> ''
  AND (name_source = 'ORGANISATION' OR name_value IS DISTINCT FROM trim(organisation))
