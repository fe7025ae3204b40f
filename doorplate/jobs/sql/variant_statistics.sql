SELECT count(*) AS total_uprns, coalesce(sum(variant_count), 0)::BIGINT AS total_variants,
       round(avg(variant_count), 2) AS mean_variants, median(variant_count) AS median_variants,
       min(variant_count) AS min_variants, max(variant_count) AS max_variants
FROM variant_counts
