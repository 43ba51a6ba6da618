SELECT
    from_type,
    to_type,
    count(*) AS transitions,
    count(DISTINCT bet) AS bets,
    min(wait) AS min_wait_us,
    max(wait) AS max_wait_us
FROM (
    SELECT
        bet,
        lag(type) OVER in_order AS from_type,
        type AS to_type,
        epoch_us(event_at) - epoch_us(lag(event_at) OVER in_order) AS wait
    FROM {{distinct_events}}
    WHERE bet IS NOT NULL AND type IS NOT NULL
    WINDOW in_order AS (PARTITION BY bet ORDER BY event_at, id, type)
)
GROUP BY ALL
