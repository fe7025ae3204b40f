SELECT *
FROM (SELECT uprn,
             (SELECT count(DISTINCT lpi_key) FROM lpi t WHERE t.uprn = p.uprn) AS addresses,
             (SELECT count(DISTINCT class_key) FROM classification t WHERE t.uprn = p.uprn)
                 AS classifications,
             (SELECT count(DISTINCT udprn) FROM delivery_point t WHERE t.uprn = p.uprn)
                 AS delivery_points,
             (SELECT count(DISTINCT t.uprn) FROM blpu t WHERE t.parent_uprn = p.uprn) AS children,
             max(multi_occ_count)::INTEGER AS claimed_children
      FROM blpu p
      WHERE uprn IS NOT NULL
      GROUP BY uprn)
WHERE addresses = 0 OR classifications = 0 OR delivery_points > 1 OR claimed_children <> children
