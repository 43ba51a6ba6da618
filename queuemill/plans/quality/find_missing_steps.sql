WITH steps AS (
    SELECT bet, step, min(received_at) AS received_at FROM {{events}} WHERE step > 0 GROUP BY ALL
)
SELECT
    bet,
    1 + coalesce(max(other.step) FILTER (other.step < own.step), 0) AS first_missing,
    own.step - 1 AS last_missing,
    min(other.received_at) FILTER (other.step >= own.step) AS noticed_at
FROM steps AS own JOIN steps AS other USING (bet)
GROUP BY bet, own.step
HAVING first_missing <= last_missing
