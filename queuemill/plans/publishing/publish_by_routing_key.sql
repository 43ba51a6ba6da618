SELECT
    CASE WHEN strlen(routing_key) BETWEEN 1 AND 255 THEN routing_key END AS queue,
    count(*) AS messages,
    count(DISTINCT id) AS distinct_ids,
    min(id) AS least_id,
    max(id) AS greatest_id
FROM outbox_records
GROUP BY ALL
