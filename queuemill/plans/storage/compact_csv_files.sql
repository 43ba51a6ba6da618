WITH last_attempts AS (
    SELECT batch_id, attempt, record_text AS text
    FROM csv_records
    QUALIFY attempt = max(attempt) OVER (PARTITION BY batch_id)
)
SELECT
    batch_id,
    attempt,
    count(*) AS records,
    sum(strlen(text))::BIGINT AS record_bytes,
    sum({{crc32}})::BIGINT AS checksum
FROM last_attempts
WHERE text <> '' AND NOT starts_with(text, 'customerid,datacontenttype,')
GROUP BY ALL
