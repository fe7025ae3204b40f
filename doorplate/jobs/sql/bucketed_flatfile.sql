-- Buckets change how the rows are computed, not what they are.
SELECT * FROM build_flatfile
