SELECT uprn, name_source, name_value, start_date, base_address, postcode, logical_status,
       official_flag, blpu_state, postal_address_code, parent_uprn, hierarchy_level
FROM occupier_names
JOIN best_current_address USING (uprn)
WHERE is_current
