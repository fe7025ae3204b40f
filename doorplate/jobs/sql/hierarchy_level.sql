SELECT uprn, parent_uprn, hierarchy_level
FROM properties_with_level
