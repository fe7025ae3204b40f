SELECT coalesce(f.source, 'ALL') AS source, coalesce(f.variant_label, 'ALL') AS variant_label,
       count(*) AS variants, count(DISTINCT uprn) AS properties,
       count(*) FILTER (is_primary) AS primaries
FROM build_flatfile f
GROUP BY ROLLUP (f.source, f.variant_label)
