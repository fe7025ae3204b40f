SELECT DISTINCT ON (n.id)
       uprn, name_source, name_value, n.start_date, n.end_date,
       ((a.start_date IS NULL OR a.start_date <= n.end_date)
        AND (a.end_date IS NULL OR a.end_date >= n.start_date)) IS TRUE AS periods_overlap,
       base_address, postcode, logical_status, official_flag, blpu_state, postal_address_code,
       parent_uprn, hierarchy_level
FROM (SELECT *, row_number() OVER () AS id FROM occupier_names WHERE NOT is_current) n
JOIN ranked_addresses a USING (uprn)
ORDER BY n.id, periods_overlap DESC, place
