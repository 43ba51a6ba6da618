WITH bet_steps AS (SELECT * FROM {{distinct_events}} WHERE bet IS NOT NULL),
settlements AS (
    SELECT *
    FROM bet_steps
    WHERE type = 'bet.settled'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY bet, event_at ORDER BY id DESC, amount DESC NULLS LAST
    )
)
SELECT
    r.bet,
    r.id AS reversal_id,
    r.event_at AS reversed_at,
    r.amount AS reversed_amount,
    s.id AS settlement_id,
    s.event_at AS settled_at,
    s.amount AS settled_amount,
    CASE
        WHEN s.bet IS NULL THEN 'orphan'
        WHEN s.amount = r.amount THEN 'matched'
        ELSE 'amount_differs'
    END AS status
FROM bet_steps AS r ASOF LEFT JOIN settlements AS s ON r.bet = s.bet AND r.event_at >= s.event_at
WHERE r.type = 'bet.reversed'
