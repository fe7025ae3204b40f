SELECT * FROM official_variants
UNION ALL SELECT * FROM business_variants
UNION ALL SELECT * FROM postal_variants
UNION ALL SELECT * FROM floor_variants
