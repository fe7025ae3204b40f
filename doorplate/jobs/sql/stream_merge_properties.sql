SELECT * FROM merged_blpu
