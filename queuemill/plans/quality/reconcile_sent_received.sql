WITH sent AS (
    SELECT source, id, count(*) AS n, timezone('UTC', min(sent_at)) AS first_sent_at
    FROM publish_log
    WHERE id <> ''
    GROUP BY ALL
),
received AS (
    SELECT source, id, count(*) AS n, timezone('UTC', min(received_at)) AS first_received_at
    FROM bet_events
    WHERE id <> ''
    GROUP BY ALL
)
SELECT
    coalesce(sent.source, received.source) AS source,
    coalesce(sent.id, received.id) AS id,
    CASE
        WHEN received.n IS NULL THEN 'lost'
        WHEN sent.n IS NULL THEN 'unlogged'
        WHEN received.n > 1 THEN 'duplicated'
        ELSE 'resent'
    END AS status,
    coalesce(sent.n, 0) AS sends,
    coalesce(received.n, 0) AS receipts,
    first_sent_at,
    first_received_at
FROM sent FULL JOIN received
    ON sent.id = received.id AND sent.source IS NOT DISTINCT FROM received.source
WHERE sends <> 1 OR receipts <> 1
