SELECT
    traceid,
    count(*) AS messages,
    count(DISTINCT id) AS events,
    count(DISTINCT customerid) AS customers,
    count(DISTINCT source) AS sources,
    timezone('UTC', min(received_at)) AS first_received_at,
    epoch_us(max(received_at)) - epoch_us(min(received_at)) AS spread_us
FROM bet_events
WHERE regexp_full_match(traceid, '[0-9a-f]{32}') AND traceid <> repeat('0', 32)
GROUP BY ALL
HAVING count(DISTINCT id) > 1
