SELECT uprn, address_concat, postcode, source, variant_label, is_primary, classification_code, udprn
FROM build_flatfile
WHERE uprn = (SELECT uprn FROM build_flatfile ORDER BY md5('42:' || uprn), uprn LIMIT 1)
