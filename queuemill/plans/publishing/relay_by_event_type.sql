WITH messages AS (
    SELECT delivery_id, body AS text, CASE WHEN kind = 'OBJECT' THEN body ELSE '{}' END AS object
    FROM {{decoded}}
    WHERE on_main_queue
),
types AS (
    SELECT delivery_id, CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$' END AS name
    FROM messages, json_each(object) AS m
    WHERE m.key = 'type'
    QUALIFY m.id = max(m.id) OVER (PARTITION BY delivery_id)
)
SELECT
    CASE WHEN strlen(name) BETWEEN 1 AND 255 THEN name ELSE 'unrouted' END AS queue,
    count(*) AS messages,
    coalesce(sum(strlen(text)), 0)::BIGINT AS body_bytes,
    coalesce(sum({{crc32}}), 0)::BIGINT AS checksum
FROM messages LEFT JOIN types USING (delivery_id)
GROUP BY ALL
