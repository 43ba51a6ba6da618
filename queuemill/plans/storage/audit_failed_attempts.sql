WITH written AS (
    SELECT
        *,
        attempt = max(attempt) OVER (PARTITION BY batch_id) AS succeeded,
        regexp_replace(record_text, '"[^"]*"', 'quoted', 'g') AS unquoted,
        string_split(record_text, ',')[-1] AS last_field,
        trim(last_field, '"') AS text
    FROM csv_records
),
fates AS (
    SELECT
        *,
        CASE
            WHEN bool_or(succeeded) OVER (PARTITION BY batch_id, record_text) THEN 'rewritten'
            WHEN contains(unquoted, '"') OR len(string_split(unquoted, ',')) <> 14 THEN 'broken'
            WHEN last_field <> '' AND {{instant}} IS NULL THEN 'broken'
            ELSE 'lost'
        END AS fate
    FROM written
    WHERE record_text <> '' AND NOT starts_with(record_text, 'customerid,datacontenttype,')
)
SELECT
    batch_id,
    attempt,
    count(*) AS records,
    count(*) FILTER (fate = 'rewritten') AS rewritten,
    count(*) FILTER (fate = 'broken') AS broken,
    count(*) FILTER (fate = 'lost') AS lost
FROM fates
WHERE NOT succeeded
GROUP BY ALL
