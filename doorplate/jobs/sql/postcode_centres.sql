SELECT postcode_key, count(DISTINCT uprn) AS properties, count(*) FILTER (located) AS points,
       avg(x) FILTER (located) AS centre_x, avg(y) FILTER (located) AS centre_y
FROM (SELECT DISTINCT
             nullif(upper(regexp_replace(postcode_locator, '[^A-Za-z0-9]', '', 'g')), '')
                 AS postcode_key,
             uprn, x_coordinate AS x, y_coordinate AS y,
             isfinite(x) AND isfinite(y) AND NOT (x = 0 AND y = 0) AS located
      FROM blpu)
WHERE uprn IS NOT NULL AND postcode_key IS NOT NULL
GROUP BY postcode_key
