SELECT count(DISTINCT uprn) AS total_uprns, count(*) AS total_rows,
       if(total_uprns = 0, 0, (total_rows - total_uprns) / total_uprns * 100) AS uplift_pct
FROM build_flatfile
