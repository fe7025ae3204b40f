SELECT DISTINCT c.uprn, f.address_concat, c.variant_label, table_name, record_key,
       f.variant_label AS published_label, f.is_primary
FROM (SELECT uprn, base_address AS raw_address,
             ['APPROVED', 'ALTERNATIVE', 'PROVISIONAL', 'HISTORICAL'][status_rank + 1] AS variant_label,
             'lpi' AS table_name, lpi_key AS record_key
      FROM address_base
      WHERE base_address <> ''
      UNION ALL
      SELECT uprn, word || ' ' || base_address, 'CUSTOM_LEVEL', 'lpi', lpi_key
      FROM addresses_with_floor
      UNION ALL
      SELECT n.uprn, name_value || ' ' || base_address,
             if(n.end_date IS NULL, 'BUSINESS_CURRENT', 'BUSINESS_HISTORICAL')
                 || if(name_source = 'LEGAL_NAME', '_LEGAL', ''),
             'organisation', org_key
      FROM (SELECT * FROM current_occupiers UNION BY NAME SELECT * FROM historical_occupiers) n
      JOIN organisation o
        ON o.uprn = n.uprn
       AND o.start_date IS NOT DISTINCT FROM n.start_date AND o.end_date IS NOT DISTINCT FROM n.end_date
       AND name_value = if(name_source = 'LEGAL_NAME', nullif(trim(legal_name), trim(o.organisation)),
                           trim(o.organisation))
      UNION ALL
      SELECT uprn, english_text, 'DELIVERY', 'delivery_point', udprn::VARCHAR
      FROM envelope_texts
      WHERE english_text <> '') c
LEFT JOIN build_flatfile f
  ON f.uprn = c.uprn AND f.address_concat = regexp_replace(replace(raw_address, '''', ''), '[ \t\n\f\r]+', ' ')
