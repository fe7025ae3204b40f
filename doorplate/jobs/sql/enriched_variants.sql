SELECT tidied, uprn, postcode, address_concat, classification_code, logical_status, blpu_state,
       postal_address_code, udprn, parent_uprn, hierarchy_level, source, variant_label,
       v.is_primary OR row_number() OVER (
           PARTITION BY tidied, uprn
           ORDER BY v.is_primary DESC, source_rank, variant_label, address_concat) = 1 AS is_primary
FROM winning_variants v
LEFT JOIN best_classification USING (uprn)
LEFT JOIN best_delivery_point USING (uprn)
