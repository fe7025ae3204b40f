SELECT *
FROM address_base
JOIN (VALUES (-1, 'BASEMENT'), (0, 'GROUND'), (1, 'FIRST'), (2, 'SECOND'), (3, 'THIRD'),
             (4, 'FOURTH'), (5, 'FIFTH'), (6, 'SIXTH')) floors (number, word)
  ON number = try_cast(regexp_extract(level, '^(-?[0-9]+)(,|$)', 1) AS INTEGER)
WHERE base_address <> ''
