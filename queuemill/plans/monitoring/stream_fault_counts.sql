SELECT
    virtual_host,
    queue,
    date_trunc('hour', delivered_at) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (fault = 'empty') AS empty,
    count(*) FILTER (fault = 'malformed') AS malformed,
    count(*) FILTER (fault = 'not_object') AS not_object,
    count(*) FILTER (fault = 'wrong_type') AS wrong_type
FROM {{decoded}}
GROUP BY ALL
