SELECT issued_at::DATE AS issue_date, table_name, change_type, count(*) AS deliveries,
       count(*) FILTER (received_at > issued_at + INTERVAL 24 HOURS) AS late_deliveries
FROM usable_changes
GROUP BY ALL
