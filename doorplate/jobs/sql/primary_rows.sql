SELECT DISTINCT ON (uprn) *
FROM build_flatfile
WHERE is_primary
ORDER BY uprn, address_concat
