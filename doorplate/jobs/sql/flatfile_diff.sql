SELECT uprn, address_concat,
       CASE WHEN o.uprn IS NULL THEN 'added' WHEN n.uprn IS NULL THEN 'removed' ELSE 'changed' END AS change,
       if(change <> 'changed', NULL, concat_ws(',',
           if(o.blpu_state IS DISTINCT FROM n.blpu_state, 'blpu_state', NULL),
           if(o.classification_code IS DISTINCT FROM n.classification_code, 'classification_code', NULL),
           if(o.hierarchy_level IS DISTINCT FROM n.hierarchy_level, 'hierarchy_level', NULL),
           if(o.is_primary IS DISTINCT FROM n.is_primary, 'is_primary', NULL),
           if(o.logical_status IS DISTINCT FROM n.logical_status, 'logical_status', NULL),
           if(o.parent_uprn IS DISTINCT FROM n.parent_uprn, 'parent_uprn', NULL),
           if(o.postal_address_code IS DISTINCT FROM n.postal_address_code, 'postal_address_code', NULL),
           if(o.postcode IS DISTINCT FROM n.postcode, 'postcode', NULL),
           if(o.source IS DISTINCT FROM n.source, 'source', NULL),
           if(o.udprn IS DISTINCT FROM n.udprn, 'udprn', NULL),
           if(o.variant_label IS DISTINCT FROM n.variant_label, 'variant_label', NULL)
       )) AS changed_columns,
       o.variant_label AS old_label, n.variant_label AS new_label
FROM build_flatfile o
FULL JOIN refresh_flatfile n USING (uprn, address_concat)
WHERE changed_columns IS DISTINCT FROM ''
