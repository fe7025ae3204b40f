SELECT DISTINCT ON (table_name, record_key)
       table_name, record_key, change_type, issued_at, pro_order, change_id
FROM usable_changes
ORDER BY table_name, record_key, issued_at DESC, pro_order DESC NULLS LAST, change_id DESC
