SELECT uprn, postcode, name_value || ' ' || base_address AS raw_address, 'ORGANISATION' AS source,
       logical_status, official_flag, blpu_state, postal_address_code, parent_uprn, hierarchy_level,
       label || if(name_source = 'LEGAL_NAME', '_LEGAL', '') AS variant_label, false AS is_primary
FROM (SELECT *, 'BUSINESS_CURRENT' AS label FROM current_occupiers
      UNION ALL BY NAME
      SELECT *, 'BUSINESS_HISTORICAL' AS label FROM historical_occupiers)
