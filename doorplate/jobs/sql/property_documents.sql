SELECT uprn, variants[1].address_concat AS primary_address, variants[1].postcode AS postcode,
       classification_code, udprn, len(variants) AS variant_count, variants
FROM (SELECT uprn, classification_code, udprn,
             list(struct_pack(address_concat, postcode, variant_label, is_primary)
                  ORDER BY is_primary DESC, address_concat) AS variants
      FROM build_flatfile
      GROUP BY ALL)
