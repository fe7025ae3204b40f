SELECT uprn,
       CASE WHEN bool_and(postal_address_code IS NOT DISTINCT FROM 'N') THEN 'non_postal'
            WHEN NOT EXISTS (SELECT 1 FROM lpi l WHERE l.uprn = p.uprn) THEN 'no_address'
            WHEN NOT EXISTS (SELECT 1 FROM lpi l
                             WHERE l.uprn = p.uprn AND l.logical_status IN (1, 3, 6, 8))
                THEN 'no_eligible_status'
            ELSE 'blank_address' END AS reason
FROM blpu p
WHERE uprn IS NOT NULL AND uprn NOT IN (SELECT uprn FROM build_flatfile)
GROUP BY uprn
