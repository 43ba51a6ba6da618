WITH unwrapped AS (
    SELECT delivery_id, CASE WHEN kind = 'VARCHAR' THEN body ->> '$' ELSE body END AS text
    FROM {{decoded}}
    WHERE fault IS NOT NULL
),
escaped AS (
    SELECT
        delivery_id,
        CASE WHEN json_valid(text) THEN text ELSE array_to_string(
            list_transform(string_split(text, '\\'), lambda part: replace(part, '\_', '\\_')), '\\'
        ) END AS text
    FROM unwrapped
),
single AS (
    SELECT
        delivery_id,
        CASE
            WHEN NOT json_valid(text) THEN text
            WHEN json_array_length(text) = 1 AND json_type(text, '$[0]') = 'OBJECT'
                THEN text ->> '$[0]'
            ELSE text
        END AS text
    FROM escaped
),
bodies AS (
    SELECT
        delivery_id,
        CASE WHEN json_valid(text) THEN regexp_replace(
            json(text)::TEXT, '("(?:Base|Customer)Amount":)"(-?)0*([0-9]+)"', '\1\2\3', 'g'
        ) END AS body
    FROM single
)
SELECT
    delivery_id,
    CASE WHEN fault IS NULL THEN 'repaired' ELSE 'dead' END AS outcome,
    CASE WHEN fault IS NULL THEN id END AS id,
    CASE WHEN fault IS NULL THEN Transaction_BaseAmount END AS Transaction_BaseAmount,
    CASE WHEN fault IS NULL THEN Transaction_CustomerAmount END AS Transaction_CustomerAmount
FROM {{decoded_bodies}}
