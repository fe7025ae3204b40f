SELECT *,
       dense_rank() OVER (
           PARTITION BY uprn
           ORDER BY status_rank, coalesce(last_update_date, DATE '0001-01-01') DESC, base_address,
                    postcode NULLS LAST, official_flag NULLS LAST, blpu_state NULLS LAST,
                    postal_address_code NULLS LAST, parent_uprn NULLS LAST) AS place
FROM distinct_addresses
