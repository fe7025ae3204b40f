SELECT * FROM merged_lpi
