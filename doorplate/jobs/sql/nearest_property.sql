SELECT DISTINCT ON (request_id) request_id, uprn, sqrt(squared) AS distance_m
FROM (SELECT request_id, p.uprn, r.x_coordinate - p.x_coordinate AS dx,
             r.y_coordinate - p.y_coordinate AS dy, dx * dx + dy * dy AS squared
      FROM address_requests r
      JOIN blpu p ON p.x_coordinate BETWEEN r.x_coordinate - 101 AND r.x_coordinate + 101
      WHERE p.uprn IS NOT NULL AND squared <= 100 * 100)
RIGHT JOIN address_requests USING (request_id)
WHERE isfinite(x_coordinate) AND isfinite(y_coordinate)
ORDER BY request_id, squared, uprn
