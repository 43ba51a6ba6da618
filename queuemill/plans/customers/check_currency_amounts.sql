WITH rates AS (
    SELECT currency, rate_date, max(rate) AS rate
    FROM currency_rates
    WHERE rate IS NOT NULL
    GROUP BY ALL
),
priced AS (
    SELECT
        e.id, e.received_at, e.customerid, a.currency, e.Transaction_CustomerAmount,
        round(e.amount * r.rate::DECIMAL(30, 6))::BIGINT AS expected
    FROM {{events}} AS e
    ASOF LEFT JOIN {{accounts}} AS a ON e.customerid = a.customerid AND e.event_at >= a.valid_from
    ASOF LEFT JOIN rates AS r ON a.currency = r.currency AND e.event_date >= r.rate_date
    WHERE e.event_at IS NOT NULL
        AND e.amount IS NOT NULL
        AND e.Transaction_CustomerAmount IS NOT NULL
)
SELECT
    *,
    CASE
        WHEN currency IS NULL THEN 'no_currency'
        WHEN expected IS NULL THEN 'no_rate'
        WHEN abs(Transaction_CustomerAmount - expected) > 1 THEN 'mismatch'
    END AS status
FROM priced
WHERE status IS NOT NULL
