-- The rows of the table "bodies" with the envelope's leaves and the reason why a body is bad.
WITH kinds AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS kind FROM bodies
),
members AS (
    SELECT delivery_id, m.key AS name, m.type AS kind, m.value
    FROM kinds, json_each(CASE WHEN kinds.kind = 'OBJECT' THEN body ELSE '{}' END) AS m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY delivery_id, m.key)
),
nested AS (
    SELECT delivery_id, m.key AS name, m.type AS kind, m.value
    FROM (SELECT * FROM members WHERE name = 'Transaction' AND kind = 'OBJECT') AS parent,
        json_each(parent.value) AS m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY delivery_id, m.key)
),
top_level AS (
    SELECT
        delivery_id,
        map(list(name), list(value ->> '$')) AS texts,
        bool_or(name = 'Transaction' AND kind NOT IN ('OBJECT', 'NULL')) AS bad_transaction
    FROM members
    GROUP BY ALL
),
transactions AS (
    SELECT
        delivery_id,
        map(list(name), list(value ->> '$')) AS inner_texts,
        map(list(name), list(whole)) AS integers,
        bool_or(
            name IN ('BaseAmount', 'CustomerAmount')
            AND kind <> 'NULL'
            AND TRY_CAST(whole AS INTEGER) IS NULL
        ) AS bad_amount
    FROM (
        SELECT *, CASE WHEN kind LIKE '%BIGINT' THEN TRY_CAST(value::TEXT AS BIGINT) END AS whole
        FROM nested
    )
    GROUP BY ALL
)
SELECT
    *,
    texts['customerid'] AS customerid,
    texts['datacontenttype'] AS datacontenttype,
    texts['id'] AS id,
    texts['producttype'] AS producttype,
    texts['source'] AS source,
    texts['specversion'] AS specversion,
    texts['subject'] AS subject,
    texts['time'] AS time,
    texts['traceid'] AS traceid,
    texts['traceparent'] AS traceparent,
    texts['type'] AS type,
    TRY_CAST(integers['BaseAmount'] AS INTEGER) AS Transaction_BaseAmount,
    TRY_CAST(integers['CustomerAmount'] AS INTEGER) AS Transaction_CustomerAmount,
    inner_texts['Date'] AS Transaction_Date,
    CASE
        WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
        WHEN kind IS NULL THEN 'malformed'
        WHEN kind <> 'OBJECT' THEN 'not_object'
        WHEN bad_transaction OR bad_amount THEN 'wrong_type'
    END AS fault
FROM kinds LEFT JOIN top_level USING (delivery_id) LEFT JOIN transactions USING (delivery_id)
