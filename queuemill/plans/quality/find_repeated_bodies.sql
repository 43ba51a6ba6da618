SELECT
    min(delivery_id) AS first_delivery_id,
    virtual_host,
    queue,
    count(*) AS deliveries,
    count(*) FILTER (redelivered) AS redeliveries,
    min(delivered_at) AS first_at,
    max(delivered_at) AS last_at,
    strlen(body) AS body_bytes
FROM {{deliveries}}
WHERE body IS NOT NULL
GROUP BY virtual_host, queue, body
HAVING count(*) > 1
