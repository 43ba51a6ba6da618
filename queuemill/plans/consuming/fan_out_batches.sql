SELECT unnest(['table', 'csv', 'queue']) AS output, *
FROM (
    SELECT
        count(*) AS messages,
        count(DISTINCT id) AS distinct_ids,
        coalesce(sum("Transaction".BaseAmount), 0)::BIGINT AS base_total,
        coalesce(sum(strlen(subject)), 0)::BIGINT AS subject_bytes
    FROM bet_events
)
