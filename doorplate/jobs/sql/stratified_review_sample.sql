SELECT variant_label,
       row_number() OVER (
           PARTITION BY variant_label
           ORDER BY md5('42:' || uprn || ':' || address_concat), uprn, address_concat)::INTEGER AS rank,
       uprn, address_concat, postcode, is_primary
FROM build_flatfile
QUALIFY rank <= 100
