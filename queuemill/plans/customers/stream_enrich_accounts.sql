SELECT e.id, e.customerid, e.received_at, a.version_id, a.currency, a.market, a.status
FROM {{events}} AS e ASOF LEFT JOIN {{accounts}} AS a
    ON e.customerid = a.customerid AND e.event_at >= a.valid_from
