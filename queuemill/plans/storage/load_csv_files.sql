-- A comma ends a field if an even number of quotes has come before it.
WITH pieces AS (
    SELECT file_name, record_no, unnest(parts) AS piece, generate_subscripts(parts, 1) AS n
    FROM (SELECT *, string_split(record_text, ',') AS parts FROM csv_records)
    WHERE NOT starts_with(record_text, 'customerid,datacontenttype,')
),
balanced AS (
    SELECT
        *,
        sum(len(string_split(piece, '"')) - 1) OVER (PARTITION BY file_name, record_no ORDER BY n)
            % 2 = 0 AS ends_field
    FROM pieces
),
raw_fields AS (
    SELECT
        file_name, record_no, field_no,
        string_agg(piece, ',' ORDER BY n) AS raw,
        bool_or(ends_field) AS closed
    FROM (
        SELECT
            *,
            sum(ends_field::INTEGER) OVER (PARTITION BY file_name, record_no ORDER BY n)
                - ends_field::INTEGER AS field_no
        FROM balanced
    )
    GROUP BY ALL
),
records AS (
    SELECT
        file_name,
        record_no,
        bool_and(closed) AS closed,
        list(
            CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE nullif(raw, '') END
            ORDER BY field_no
        ) AS fields
    FROM raw_fields
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        CASE
            WHEN NOT closed OR len(fields) <> 14 THEN 'bad_shape'
            WHEN len(list_filter(fields[12:13], lambda amount: amount <> '' AND NOT (
                regexp_full_match(amount, '-?[0-9]+') AND TRY_CAST(amount AS INTEGER) IS NOT NULL
            ))) > 0 THEN 'bad_amount'
            ELSE 'ok'
        END AS status
    FROM records
)
SELECT
    file_name, record_no, status,
    f[1] AS customerid, f[2] AS datacontenttype, f[3] AS id, f[4] AS producttype, f[5] AS source,
    f[6] AS specversion, f[7] AS subject, f[8] AS time, f[9] AS traceid, f[10] AS traceparent,
    f[11] AS type,
    TRY_CAST(f[12] AS INTEGER) AS Transaction_BaseAmount,
    TRY_CAST(f[13] AS INTEGER) AS Transaction_CustomerAmount,
    f[14] AS Transaction_Date
FROM (SELECT *, CASE WHEN status = 'ok' THEN fields END AS f FROM judged)
