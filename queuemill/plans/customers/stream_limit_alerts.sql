WITH totals AS (
    SELECT
        customerid, event_date, event_at,
        sum(coalesce(amount, 0)) OVER (
            PARTITION BY customerid, event_date ORDER BY event_at
        )::BIGINT AS so_far
    FROM {{stakes}}
)
SELECT
    t.customerid, t.event_date, a.daily_limit,
    min(t.event_at) AS crossed_at,
    arg_min(t.so_far, t.event_at) AS staked
FROM totals AS t ASOF JOIN {{accounts}} AS a
    ON t.customerid = a.customerid AND t.event_date::TIMESTAMP >= a.valid_from
WHERE t.so_far > a.daily_limit
GROUP BY ALL
