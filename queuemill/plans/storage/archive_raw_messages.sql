SELECT
    delivered_at::DATE AS delivered_date,
    virtual_host,
    queue,
    count(*) AS messages,
    count(*) - count(text) AS null_bodies,
    coalesce(sum(strlen(text)), 0)::BIGINT AS body_bytes,
    coalesce(sum({{crc32}}), 0)::BIGINT AS checksum
FROM (SELECT *, body AS text FROM {{deliveries}})
GROUP BY ALL
