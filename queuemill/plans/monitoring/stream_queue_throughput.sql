SELECT
    virtual_host,
    queue,
    date_trunc('hour', delivered_at) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (redelivered) AS redeliveries,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    max(in_second) AS peak_per_second
FROM (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY virtual_host, queue, date_trunc('second', delivered_at)
        ) AS in_second
    FROM {{deliveries}}
)
GROUP BY ALL
