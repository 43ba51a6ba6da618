SELECT
    virtual_host,
    queue,
    CASE WHEN count(fault) = 0 THEN 'loaded' ELSE 'failed' END AS status,
    min(delivery_id) FILTER (fault IS NOT NULL) AS first_bad_delivery_id,
    CASE WHEN count(fault) = 0 THEN count(*) ELSE 0 END AS stored_rows
FROM {{decoded}}
GROUP BY ALL
