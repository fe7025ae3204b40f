-- Both normal forms side by side: the standard one, and the one with all spaces tidied.
SELECT DISTINCT ON (tidied, uprn, address_concat)
       tidied, uprn, postcode, address_concat, logical_status, blpu_state, postal_address_code,
       parent_uprn, hierarchy_level, source, variant_label, is_primary,
       list_position(['LPI', 'ORGANISATION', 'DELIVERY_POINT', 'CUSTOM_LEVEL'], source) AS source_rank
FROM (SELECT *, unnest([false, true]) AS tidied,
             unnest([regexp_replace(replace(raw_address, '''', ''), '[ \t\n\f\r]+', ' '),
                     trim(regexp_replace(replace(raw_address, '''', ''), '[\t\n\f\r\p{Zs}]+', ' ', 'g'))])
                 AS address_concat
      FROM union_variants)
WHERE NOT (tidied AND address_concat = '')
ORDER BY tidied, uprn, address_concat, is_primary DESC, logical_status NULLS LAST, source_rank,
         variant_label, postcode NULLS LAST, blpu_state NULLS LAST, postal_address_code NULLS LAST,
         parent_uprn NULLS LAST
