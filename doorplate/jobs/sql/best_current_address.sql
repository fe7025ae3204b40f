SELECT DISTINCT ON (uprn)
       uprn, base_address, postcode, logical_status, official_flag, blpu_state,
       postal_address_code, parent_uprn, hierarchy_level, status_rank, last_update_date
FROM ranked_addresses
WHERE logical_status <> 8
ORDER BY uprn, place, last_update_date NULLS LAST
