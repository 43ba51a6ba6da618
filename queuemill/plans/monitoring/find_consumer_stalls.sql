WITH instants AS (
    SELECT DISTINCT
        virtual_host,
        queue,
        delivered_at AS resumed_at,
        min(enqueued_at) OVER (
            PARTITION BY virtual_host, queue ORDER BY delivered_at DESC
        ) AS waiting_since
    FROM {{deliveries}}
)
SELECT
    virtual_host,
    queue,
    greatest(
        waiting_since, lag(resumed_at) OVER (PARTITION BY virtual_host, queue ORDER BY resumed_at)
    ) AS stalled_from,
    resumed_at,
    epoch_us(resumed_at) - epoch_us(stalled_from) AS stalled_us
FROM instants
QUALIFY waiting_since IS NOT NULL AND stalled_us > 30 * 60 * 1000000
