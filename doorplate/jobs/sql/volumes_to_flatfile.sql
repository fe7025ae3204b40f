WITH blpu AS (SELECT * FROM blpu_records WHERE change_id IS NULL),
     lpi AS (SELECT * FROM lpi_records WHERE change_id IS NULL),
     street_descriptor AS (SELECT * FROM street_descriptor_records WHERE change_id IS NULL),
     organisation AS (SELECT * FROM organisation_records WHERE change_id IS NULL),
     delivery_point AS (SELECT * FROM delivery_point_records WHERE change_id IS NULL),
     classification AS (SELECT * FROM classification_records WHERE change_id IS NULL)
SELECT * FROM ({build_flatfile})
