WITH bet_steps AS (SELECT * FROM {{distinct_events}} WHERE bet IS NOT NULL),
outcomes AS (SELECT * FROM bet_steps WHERE type IN ('bet.settled', 'bet.cashed_out', 'bet.voided'))
SELECT
    p.bet,
    p.id AS placed_id,
    p.event_at AS placed_at,
    p.amount AS stake,
    o.type AS outcome,
    o.event_at AS closed_at,
    o.amount AS paid
FROM bet_steps AS p LEFT JOIN outcomes AS o
    ON o.bet = p.bet AND o.event_at BETWEEN p.event_at AND p.event_at + INTERVAL 24 HOUR
WHERE p.type = 'bet.placed'
