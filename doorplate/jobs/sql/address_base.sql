SELECT uprn, a.lpi_key, a.language, a.base_address, p.postcode_locator AS postcode,
       a.logical_status, a.official_flag, p.blpu_state, p.postal_address_code, p.parent_uprn,
       p.hierarchy_level, a.level, a.start_date, a.end_date, a.last_update_date,
       list_position([1, 3, 6, 8], a.logical_status) - 1 AS status_rank
FROM addresses_with_text a
JOIN properties_with_level p USING (uprn)
WHERE status_rank >= 0 AND p.postal_address_code IS DISTINCT FROM 'N'
