WITH flagged AS (
    SELECT
        *,
        event_at > lag(event_at) OVER (PARTITION BY customerid ORDER BY event_at)
            + INTERVAL 30 MINUTE AS opens
    FROM {{stakes}}
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customerid ORDER BY event_at) AS session
    FROM flagged
)
SELECT
    customerid,
    min(event_at) AS started_at,
    max(event_at) AS ended_at,
    count(*) AS bets,
    count(DISTINCT producttype) AS products,
    coalesce(sum(amount), 0)::BIGINT AS staked
FROM numbered
GROUP BY customerid, session
