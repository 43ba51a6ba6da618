SELECT
    id, received_at, bet, step, event_at,
    CASE WHEN event_at IS NOT NULL
        THEN rpad(regexp_extract(time, '\.([0-9]+)', 1), 7, '0')[7]::INTEGER
    END AS event_ticks,
    booked_at,
    context[2] AS parent_traceid,
    context[3] AS parent_spanid,
    ('0x' || context[4])::INTEGER % 2 = 1 AS sampled
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            traceparent, '[0-9a-f]{2}-[0-9a-f]{32}-[0-9a-f]{16}-[0-9a-f]{2}'
        ) THEN string_split(traceparent, '-') END AS context
    FROM {{events}}
)
