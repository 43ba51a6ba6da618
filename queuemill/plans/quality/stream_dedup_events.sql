WITH copies AS (
    SELECT source, id, received_at, time, type, traceid, Transaction_BaseAmount FROM {{events}}
)
SELECT *, count(*) OVER (PARTITION BY source, id) AS copies
FROM copies
WHERE id <> ''
QUALIFY row_number() OVER (
    PARTITION BY source, id
    ORDER BY received_at, time NULLS FIRST, type NULLS FIRST, traceid NULLS FIRST,
        Transaction_BaseAmount NULLS FIRST
) = 1
UNION ALL
SELECT *, 1 FROM copies WHERE coalesce(id, '') = ''
