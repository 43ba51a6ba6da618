SELECT
    customerid,
    type,
    count(*) AS messages,
    coalesce(sum(Transaction_BaseAmount), 0)::BIGINT AS base_total,
    coalesce(sum(Transaction_CustomerAmount), 0)::BIGINT AS customer_total,
    max(received_at) AS last_received_at
FROM {{events}}
GROUP BY ALL
