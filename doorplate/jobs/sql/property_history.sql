SELECT uprn, issued_at AS valid_from,
       lead(issued_at) OVER (PARTITION BY uprn ORDER BY issued_at) AS valid_to,
       fields[5]::INTEGER AS logical_status, fields[6] AS blpu_state, fields[21] AS postcode_locator,
       fields[8]::BIGINT AS parent_uprn
FROM (SELECT DISTINCT ON (uprn, issued_at) *
      FROM usable_changes
      WHERE table_name = 'blpu'
      ORDER BY uprn, issued_at, pro_order DESC NULLS LAST, change_id DESC)
QUALIFY change_type <> 'D'
