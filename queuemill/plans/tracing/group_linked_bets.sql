-- Each bet hands its label to the bets of its traces, for as long as that lowers theirs.
WITH RECURSIVE mentions AS (SELECT DISTINCT bet, traceid FROM {{events}} WHERE bet IS NOT NULL),
links AS (
    SELECT *
    FROM mentions
    WHERE regexp_full_match(traceid, '[0-9a-f]{32}') AND traceid <> repeat('0', 32)
),
labels (bet, label) USING KEY (bet) AS (
    SELECT DISTINCT bet, bet FROM mentions
    UNION ALL
    SELECT links.bet, min(offers.label)
    FROM (
        SELECT traceid, min(label) AS label FROM labels JOIN links USING (bet) GROUP BY ALL
    ) AS offers
    JOIN links USING (traceid)
    JOIN recurring.labels AS held ON held.bet = links.bet
    WHERE offers.label < held.label
    GROUP BY ALL
)
SELECT bet, label AS group_bet, count(*) OVER (PARTITION BY label) AS group_size FROM labels
