SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (SELECT 'lpi' AS table_name, 'usrn' AS column_name, usrn AS missing_id FROM lpi
      UNION ALL SELECT 'lpi', 'uprn', uprn FROM lpi
      UNION ALL SELECT 'delivery_point', 'uprn', uprn FROM delivery_point
      UNION ALL SELECT 'organisation', 'uprn', uprn FROM organisation
      UNION ALL SELECT 'classification', 'uprn', uprn FROM classification
      UNION ALL SELECT 'successor', 'uprn', uprn FROM successor
      UNION ALL SELECT 'successor', 'successor', successor FROM successor
      UNION ALL SELECT 'blpu', 'parent_uprn', parent_uprn FROM blpu)
WHERE missing_id IS NOT NULL
  AND NOT if(column_name = 'usrn',
             EXISTS (SELECT 1 FROM street_descriptor WHERE usrn = missing_id),
             EXISTS (SELECT 1 FROM blpu WHERE uprn = missing_id))
GROUP BY ALL
