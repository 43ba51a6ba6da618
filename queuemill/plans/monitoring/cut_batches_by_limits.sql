WITH RECURSIVE arrivals AS (
    SELECT
        virtual_host, queue, delivery_id,
        coalesce(enqueued_at, delivered_at) AS arrived_at,
        row_number() OVER in_order AS n,
        count(*) OVER (PARTITION BY virtual_host, queue) AS size,
        -- After a pause of the whole limit a batch opens, whatever came before.
        coalesce(arrived_at >= lag(arrived_at) OVER in_order + INTERVAL 2 SECOND, true) AS paused
    FROM {{deliveries}}
    WINDOW in_order AS (
        PARTITION BY virtual_host, queue ORDER BY coalesce(enqueued_at, delivered_at), delivery_id
    )
),
instants AS (
    SELECT virtual_host, queue, arrived_at - INTERVAL 2 SECOND AS deadline, min(n) AS n
    FROM arrivals
    GROUP BY ALL
),
candidates AS (
    SELECT a.*, least(a.n + 1000, coalesce(i.n, a.size + 1)) AS next
    FROM arrivals AS a ASOF LEFT JOIN instants AS i
        ON a.virtual_host = i.virtual_host AND a.queue = i.queue AND a.arrived_at <= i.deadline
),
openers AS (
    SELECT * FROM candidates WHERE paused
    UNION ALL
    SELECT c.*
    FROM openers AS o JOIN candidates AS c
        ON c.virtual_host = o.virtual_host AND c.queue = o.queue AND c.n = o.next AND NOT c.paused
)
SELECT
    virtual_host,
    queue,
    row_number() OVER (PARTITION BY virtual_host, queue ORDER BY n) AS batch_no,
    arrived_at AS opened_at,
    delivery_id AS first_delivery_id,
    (next - n)::INTEGER AS messages,
    CASE WHEN next - n = 1000 THEN 'count' ELSE 'time' END AS closed_by
FROM openers
