WITH kept AS (SELECT * FROM build_flatfile WHERE variant_label <> 'HISTORICAL'),
     largest AS (SELECT uprn FROM kept GROUP BY uprn ORDER BY count(*) DESC, uprn LIMIT 100)
SELECT uprn, address_concat, postcode, source, variant_label, is_primary, classification_code, udprn
FROM kept
WHERE uprn = (SELECT uprn FROM largest ORDER BY md5('42:' || uprn), uprn LIMIT 1)
