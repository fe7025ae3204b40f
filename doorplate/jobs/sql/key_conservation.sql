SELECT count(i.uprn) AS input_uprns, count(o.uprn) AS output_uprns,
       count(*) FILTER (o.uprn IS NULL) AS lost, count(*) FILTER (i.uprn IS NULL) AS gained,
       input_uprns = output_uprns AS counts_equal
FROM (SELECT DISTINCT uprn FROM distinct_addresses) i
FULL JOIN variant_counts o ON i.uprn = o.uprn
