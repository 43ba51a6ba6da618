WITH objects AS (
    SELECT *
    FROM {{deliveries}}
    WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
),
top_level AS (
    SELECT delivery_id, delivered_at, '' AS parent, m.key AS member, m.type, m.value
    FROM objects, json_each(body) AS m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY delivery_id, m.key)
),
nested AS (
    SELECT delivery_id, delivered_at, 'Transaction' AS parent, m.key AS member, m.type, m.value
    FROM (SELECT * FROM top_level WHERE member = 'Transaction' AND type = 'OBJECT') AS owner,
        json_each(owner.value) AS m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY delivery_id, m.key)
),
sightings AS (
    SELECT
        *,
        CASE
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(value::TEXT, '-?[0-9]+') THEN 'integer'
            WHEN type = 'DOUBLE' THEN 'number'
            ELSE lower(type)
        END AS kind,
        CASE
            WHEN parent = '' AND member = 'Transaction' THEN 'object'
            WHEN parent = '' AND member IN (
                'customerid', 'datacontenttype', 'id', 'producttype', 'source', 'specversion',
                'subject', 'time', 'traceid', 'traceparent', 'type'
            ) THEN 'string'
            WHEN parent <> '' AND member IN ('BaseAmount', 'CustomerAmount') THEN 'integer'
            WHEN parent <> '' AND member = 'Date' THEN 'string'
        END AS declared
    FROM (SELECT * FROM top_level UNION ALL SELECT * FROM nested)
)
SELECT
    parent,
    member,
    kind,
    CASE
        WHEN declared IS NULL THEN 'unknown'
        WHEN kind IN ('null', declared) THEN 'declared'
        ELSE 'mistyped'
    END AS status,
    count(*) AS messages,
    min(delivered_at) AS first_seen,
    max(delivered_at) AS last_seen
FROM sightings
GROUP BY ALL
