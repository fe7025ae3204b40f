SELECT uprn, postcode, word || ' ' || base_address AS raw_address, 'CUSTOM_LEVEL' AS source,
       NULL::INTEGER AS logical_status, NULL::VARCHAR AS official_flag,
       NULL::VARCHAR AS blpu_state, NULL::VARCHAR AS postal_address_code,
       NULL::BIGINT AS parent_uprn, NULL::VARCHAR AS hierarchy_level,
       'CUSTOM_LEVEL' AS variant_label, false AS is_primary
FROM addresses_with_floor
