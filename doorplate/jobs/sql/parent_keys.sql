SELECT DISTINCT parent_uprn AS uprn
FROM blpu
WHERE parent_uprn IS NOT NULL
