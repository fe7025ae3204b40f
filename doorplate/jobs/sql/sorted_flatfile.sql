SELECT *, row_number() OVER (ORDER BY uprn, source, variant_label, address_concat) AS position
FROM build_flatfile
