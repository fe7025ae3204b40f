SELECT *, row_number() OVER (ORDER BY variant_count DESC, uprn)::INTEGER AS rank
FROM variant_counts
QUALIFY rank <= 100
