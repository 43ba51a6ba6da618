WITH sends AS (SELECT DISTINCT source, timezone('UTC', sent_at) AS sent_at FROM publish_log)
SELECT
    *,
    epoch_us(coalesce(resumed_at, (SELECT max(sent_at) FROM sends))) - epoch_us(silent_from)
        AS silent_us
FROM (
    SELECT
        source,
        sent_at AS silent_from,
        lead(sent_at) OVER (PARTITION BY source ORDER BY sent_at) AS resumed_at
    FROM sends
    WHERE source IS NOT NULL
)
WHERE silent_us > 30 * 60 * 1000000
