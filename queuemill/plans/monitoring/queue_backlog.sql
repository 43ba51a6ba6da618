WITH waits AS (SELECT * FROM {{deliveries}} WHERE enqueued_at <= delivered_at),
moves AS (
    SELECT virtual_host, queue, enqueued_at AS instant, 1 AS change FROM waits
    UNION ALL
    SELECT virtual_host, queue, delivered_at, -1 FROM waits
),
depths AS (
    SELECT *, sum(change) OVER (PARTITION BY virtual_host, queue ORDER BY instant)::BIGINT AS depth
    FROM (
        SELECT * FROM moves
        UNION ALL
        SELECT DISTINCT virtual_host, queue, date_trunc('hour', instant), 0 FROM moves
    )
)
SELECT
    virtual_host,
    queue,
    date_trunc('hour', instant) AS hour_start,
    count(*) FILTER (change = 1) AS enqueued,
    count(*) FILTER (change = -1) AS delivered,
    max(depth) AS peak_depth,
    arg_max(depth, instant) AS end_depth
FROM depths
GROUP BY ALL
