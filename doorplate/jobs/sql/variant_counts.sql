SELECT uprn, count(*) AS variant_count
FROM build_flatfile
GROUP BY uprn
