SELECT DISTINCT uprn, d.record_key::BIGINT AS udprn, p.issued_at AS registered_at,
       d.issued_at AS postal_at, (epoch_us(postal_at) - epoch_us(registered_at)) // 60000000 AS lag_minutes
FROM usable_changes p
JOIN usable_changes d USING (uprn, change_type)
WHERE change_type = 'I' AND p.table_name = 'blpu' AND d.table_name = 'delivery_point'
  AND d.issued_at BETWEEN p.issued_at AND p.issued_at + INTERVAL 30 DAYS
