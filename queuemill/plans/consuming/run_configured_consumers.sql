WITH settings AS (
    SELECT
        consumer,
        queue,
        coalesce(virtual_host, '/') AS virtual_host,
        coalesce(exchange_name, '') AS exchange_name,
        coalesce(time_limit, '2000') AS time_limit,
        coalesce(max_messages, '1000') AS cap
    FROM consumer_settings
),
done AS (
    SELECT
        consumer,
        TRY_CAST(time_limit AS INTEGER) AS time_limit_ms,
        TRY_CAST(cap AS INTEGER) AS max_messages,
        count(delivery_id) AS messages,
        coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
    FROM settings LEFT JOIN queue_messages USING (virtual_host, queue)
    WHERE queue <> ''
        AND exchange_name = ''
        AND regexp_full_match(time_limit, '[0-9]{1,9}') AND trim(time_limit, '0') <> ''
        AND regexp_full_match(cap, '[0-9]{1,9}') AND trim(cap, '0') <> ''
    GROUP BY ALL
)
SELECT
    consumer,
    CASE WHEN messages IS NULL THEN 'rejected' ELSE 'done' END AS status,
    time_limit_ms, max_messages, messages, body_bytes
FROM settings LEFT JOIN done USING (consumer)
