SELECT
    delivery_id,
    coalesce(fault, 'accepted') AS outcome,
    CASE WHEN fault IS NULL THEN id END AS id,
    CASE WHEN fault IS NULL THEN Transaction_BaseAmount END AS Transaction_BaseAmount,
    CASE WHEN fault IS NOT NULL THEN body END AS body
FROM {{decoded}}
WHERE on_main_queue
