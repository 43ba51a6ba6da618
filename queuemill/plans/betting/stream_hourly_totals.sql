SELECT
    date_trunc('hour', event_at) AS hour_start,
    producttype,
    type,
    count(*) AS events,
    coalesce(sum(amount), 0)::BIGINT AS base_total,
    max(amount) AS base_max
FROM {{distinct_events}}
GROUP BY ALL
