WITH verdicts AS (
    SELECT
        source,
        coalesce(id <> '' AND source <> '' AND specversion <> '' AND type <> '', false) AS required,
        Transaction_BaseAmount IS NOT NULL AND Transaction_CustomerAmount IS NOT NULL AS amounts,
        coalesce(specversion = '1.0', true) AS version,
        coalesce(datacontenttype = 'application/json', true) AS content_type,
        coalesce(regexp_full_match(customerid, '[A-Z][0-9]{7}'), true) AS customer,
        time IS NULL OR event_at IS NOT NULL AS time,
        traceparent IS NULL OR coalesce(
            starts_with(traceparent, '00-' || traceid)
            AND regexp_full_match(traceparent[length(traceid) + 4:], '-[0-9a-f]{16}-[0-9a-f]{2}'),
            false
        ) AS trace
    FROM {{events}}
)
SELECT source, rule, count(*) AS checked, count(*) FILTER (NOT kept) AS failed
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (source)) INTO NAME rule VALUE kept)
GROUP BY ALL
