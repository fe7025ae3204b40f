SELECT uprn, postcode, english_text AS raw_address, 'DELIVERY_POINT' AS source,
       NULL::INTEGER AS logical_status, NULL::VARCHAR AS official_flag,
       NULL::VARCHAR AS blpu_state, NULL::VARCHAR AS postal_address_code,
       NULL::BIGINT AS parent_uprn, NULL::VARCHAR AS hierarchy_level,
       'DELIVERY' AS variant_label, false AS is_primary
FROM envelope_texts
WHERE english_text <> ''
