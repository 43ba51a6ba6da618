SELECT
    CASE
        WHEN event_at IS NULL THEN 'untimed'
        WHEN received_at > event_at + INTERVAL 1 HOUR THEN 'late'
        WHEN received_at < event_at - INTERVAL 1 MINUTE THEN 'early'
        ELSE 'on_time'
    END AS lane,
    received_date,
    count(*) AS messages,
    coalesce(sum(amount), 0)::BIGINT AS base_total,
    min(event_at) AS earliest_event_at,
    max(event_at) AS latest_event_at
FROM {{events}}
GROUP BY ALL
