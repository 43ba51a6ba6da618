SELECT customerid, window_start, count(*) AS bets, coalesce(sum(amount), 0)::BIGINT AS staked
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM {{stakes}}
)
GROUP BY ALL
HAVING count(*) >= 5
