SELECT uprn, postcode, base_address AS raw_address, 'LPI' AS source, logical_status, official_flag,
       blpu_state, postal_address_code, parent_uprn, hierarchy_level,
       ['APPROVED', 'ALTERNATIVE', 'PROVISIONAL', 'HISTORICAL'][status_rank + 1] AS variant_label,
       logical_status = 1 AS is_primary
FROM distinct_addresses
