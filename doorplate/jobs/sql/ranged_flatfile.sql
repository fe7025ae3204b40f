-- Ranges change where the rows lie, not what they are.
SELECT * FROM build_flatfile
