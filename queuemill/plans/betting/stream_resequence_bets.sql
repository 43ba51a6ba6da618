WITH steps AS (
    SELECT bet, step, count(*) AS copies, min(received_at) AS arrived_at
    FROM {{events}} WHERE step > 0 GROUP BY ALL
),
gaps AS (
    SELECT bet, min(step) AS first_missing
    FROM (SELECT bet, step + 1 AS step FROM steps UNION SELECT bet, 1 FROM steps)
    ANTI JOIN steps USING (bet, step)
    GROUP BY bet
)
SELECT
    bet, step, copies, arrived_at,
    CASE WHEN step < first_missing THEN 'released' ELSE 'held' END AS status,
    CASE WHEN step < first_missing THEN max(arrived_at) OVER (PARTITION BY bet ORDER BY step) END
        AS released_at,
    CASE WHEN step > first_missing THEN first_missing END AS waiting_for
FROM steps JOIN gaps USING (bet)
