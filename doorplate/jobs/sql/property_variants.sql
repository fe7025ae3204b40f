SELECT uprn, address_concat, postcode, source, variant_label, is_primary, classification_code, udprn
FROM build_flatfile
WHERE uprn = (SELECT uprn FROM organisation WHERE uprn IS NOT NULL
              GROUP BY uprn ORDER BY count(*) DESC, uprn LIMIT 1)
