WITH stay AS (
    SELECT uprn, start_date, coalesce(end_date, DATE '9999-12-31') AS last_day
    FROM organisation
    WHERE uprn IS NOT NULL AND start_date <= last_day
), opening AS (
    SELECT DISTINCT uprn, start_date AS spell_start
    FROM stay s
    WHERE NOT EXISTS (SELECT 1 FROM stay o
                      WHERE o.uprn = s.uprn AND s.start_date - 1 BETWEEN o.start_date AND o.last_day)
)
SELECT s.uprn, spell_start, nullif(max(last_day), DATE '9999-12-31') AS spell_end, count(*) AS stays,
       (spell_start - lag(max(last_day)) OVER (PARTITION BY s.uprn ORDER BY spell_start) - 1)::INTEGER
           AS vacant_days_before
FROM stay s
ASOF JOIN opening o ON o.uprn = s.uprn AND s.start_date >= o.spell_start
GROUP BY s.uprn, spell_start
