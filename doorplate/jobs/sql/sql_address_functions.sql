SELECT usrn, building_address, count(DISTINCT sao) FILTER (sao <> '') AS flats
FROM addresses_with_text
GROUP BY ALL
