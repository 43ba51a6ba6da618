WITH written AS (
    SELECT
        *,
        attempt = max(attempt) OVER (PARTITION BY batch_id) AS succeeded,
        record_no = max(record_no) OVER (PARTITION BY file_name) AS is_last
    FROM csv_retry_records
),
lost AS (
    SELECT
        record_text,
        min(batch_id) AS first_batch_id,
        count(*) AS copies,
        bool_and(is_last) AS always_last,
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM written
    WHERE record_text <> '' AND NOT starts_with(record_text, 'customerid,datacontenttype,')
    GROUP BY record_text
    HAVING NOT bool_or(succeeded)
),
judged AS (
    SELECT
        *,
        CASE
            WHEN always_last AND NOT ends_with(record_text, 'Z') THEN 'cut_off'
            WHEN len(raw) <> 14 OR array_to_string(raw, ',') <> record_text THEN 'invalid'
            WHEN len(list_filter(fields[12:13], lambda amount: amount <> '' AND NOT (
                regexp_full_match(amount, '-?[0-9]+') AND TRY_CAST(amount AS INTEGER) IS NOT NULL
            ))) > 0 THEN 'invalid'
            ELSE 'salvaged'
        END AS outcome
    FROM (
        SELECT *, list_transform(raw, lambda field: CASE
            WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '')
        END) AS fields
        FROM lost
    )
)
SELECT
    record_text, first_batch_id, copies, outcome,
    CASE WHEN outcome = 'salvaged' THEN fields[3] END AS id,
    CASE WHEN outcome = 'salvaged' THEN TRY_CAST(fields[12] AS INTEGER) END
        AS Transaction_BaseAmount
FROM judged
