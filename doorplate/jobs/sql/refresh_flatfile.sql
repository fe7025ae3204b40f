WITH blpu AS (SELECT * FROM merged_blpu),
     lpi AS (SELECT * FROM merged_lpi),
     street_descriptor AS (SELECT * FROM merged_street_descriptor),
     organisation AS (SELECT * FROM merged_organisation),
     delivery_point AS (SELECT * FROM merged_delivery_point),
     classification AS (SELECT * FROM merged_classification)
SELECT * FROM ({build_flatfile})
