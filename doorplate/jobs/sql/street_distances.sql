WITH segment AS (
    SELECT fields[4]::BIGINT AS usrn, fields[16]::DOUBLE AS x1, fields[17]::DOUBLE AS y1,
           fields[20]::DOUBLE - x1 AS dx, fields[21]::DOUBLE - y1 AS dy
    FROM supplied_records
    WHERE table_name = 'street'
), measured AS (
    SELECT uprn, usrn, x_coordinate - x1 AS px, y_coordinate - y1 AS py,
           if(dx = 0 AND dy = 0, 0, greatest(0, least(1, (px * dx + py * dy) / (dx * dx + dy * dy))))
               AS along,
           sqrt(pow(px - along * dx, 2) + pow(py - along * dy, 2)) AS distance
    FROM parse_lpi_records JOIN parse_property_records USING (uprn) JOIN segment USING (usrn)
)
SELECT uprn, usrn, min(distance) AS distance_m
FROM measured
GROUP BY ALL
HAVING distance_m IS NOT NULL
