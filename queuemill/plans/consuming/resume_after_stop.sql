SELECT delivery_id, CASE WHEN delivered_at < '2025-03-17' THEN 1 ELSE 2 END AS run_no, id, type
FROM {{decoded}}
WHERE on_main_queue
