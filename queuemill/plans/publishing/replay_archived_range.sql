SELECT row_number() OVER (ORDER BY delivered_at, delivery_id) AS position, delivery_id, body
FROM {{deliveries}}
WHERE on_main_queue AND delivered_at >= '2025-03-10' AND delivered_at < '2025-03-17'
