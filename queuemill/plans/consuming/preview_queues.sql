SELECT
    virtual_host,
    queue,
    row_number() OVER (
        PARTITION BY virtual_host, queue ORDER BY delivered_at DESC, delivery_id DESC
    )::INTEGER AS position,
    delivery_id, id, type, body
FROM {{decoded}}
QUALIFY position <= 20
