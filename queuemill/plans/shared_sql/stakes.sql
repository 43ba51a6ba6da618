-- The distinct, timed bets that a known customer placed.
SELECT * FROM {{distinct_events}} WHERE type = 'bet.placed' AND customerid IS NOT NULL
