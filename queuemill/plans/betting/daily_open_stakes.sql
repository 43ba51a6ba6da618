WITH events AS {{events}},
timed AS (SELECT * FROM events WHERE bet IS NOT NULL AND event_at IS NOT NULL),
placements AS (
    SELECT DISTINCT ON (bet) bet, event_at AS placed_at, producttype, coalesce(amount, 0) AS stake
    FROM timed WHERE type = 'bet.placed'
    ORDER BY event_at, amount NULLS FIRST, producttype NULLS FIRST
),
changes AS (
    SELECT bet, event_at, type = 'bet.reversed' AS reopens, type <> 'bet.reversed' AS closes
    FROM timed JOIN placements USING (bet)
    WHERE event_at >= placed_at
        AND type IN ('bet.reversed', 'bet.settled', 'bet.cashed_out', 'bet.voided')
    UNION ALL SELECT bet, placed_at, false, false FROM placements
),
day_ends AS (
    SELECT
        report_date,
        bet,
        last(closes ORDER BY event_at, closes) AS is_closed,
        bool_or(reopens) AS was_reopened
    FROM (SELECT DISTINCT received_date AS report_date FROM events)
    JOIN changes ON event_at::DATE <= report_date
    GROUP BY ALL
)
SELECT
    report_date,
    producttype,
    count(*) AS open_bets,
    sum(stake)::BIGINT AS open_stake,
    count(*) FILTER (was_reopened) AS reopened_bets
FROM day_ends JOIN placements USING (bet)
WHERE NOT is_closed
GROUP BY ALL
