WITH marked AS (
    SELECT
        source,
        event_at,
        max(event_at) FILTER (event_at <= received_at) OVER (
            ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS mark
    FROM {{events}}
    WHERE event_at IS NOT NULL
)
SELECT
    source,
    allowance_s,
    count(*) AS messages,
    count(*) FILTER (event_at + to_seconds(allowance_s) < mark) AS late
FROM (SELECT *, unnest([10, 60, 600, 3600, 86400]) AS allowance_s FROM marked)
GROUP BY ALL
