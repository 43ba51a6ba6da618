WITH cells AS (
    SELECT unnest({{leaf_names}}) AS leaf, unnest({{leaf_texts}}) AS value, 1 AS one FROM bet_events
),
commonest AS (
    SELECT leaf, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY leaf, value
    QUALIFY row_number() OVER (PARTITION BY leaf ORDER BY top_count DESC, value) = 1
)
SELECT
    leaf,
    count(one) - count(value) AS null_values,
    count(*) FILTER (value = '') AS empty_values,
    count(DISTINCT value) AS distinct_values,
    max(strlen(value)) AS max_bytes,
    top_value,
    top_count
FROM (SELECT unnest({{leaf_names}}) AS leaf)
LEFT JOIN cells USING (leaf)
LEFT JOIN commonest USING (leaf)
GROUP BY ALL
