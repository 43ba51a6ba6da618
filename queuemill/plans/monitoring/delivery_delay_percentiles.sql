SELECT
    source, received_date, messages, negative_delays,
    delays[(messages * 50 + 99) // 100] AS p50_us,
    delays[(messages * 95 + 99) // 100] AS p95_us,
    delays[(messages * 99 + 99) // 100] AS p99_us,
    delays[-1] AS max_us
FROM (
    SELECT
        source,
        received_date,
        count(*) AS messages,
        count(*) FILTER (received_at < event_at) AS negative_delays,
        list_sort(list(epoch_us(received_at) - epoch_us(event_at))) AS delays
    FROM {{events}}
    WHERE event_at IS NOT NULL
    GROUP BY ALL
)
