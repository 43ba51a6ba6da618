WITH timed AS (
    SELECT *, {{instant}} AS event_at
    FROM (SELECT *, time AS text, Transaction_BaseAmount AS amount FROM {{decoded}})
    WHERE on_main_queue AND fault IS NULL AND id <> ''
),
kept AS (
    SELECT *
    FROM timed
    WHERE event_at IS NOT NULL
    QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY source, id)
)
SELECT
    event_at::DATE AS event_date,
    producttype,
    count(*) AS events,
    sum({{revenue}})::BIGINT AS revenue
FROM kept
GROUP BY ALL
