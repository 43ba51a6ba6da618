SELECT *, sum(movement) OVER (PARTITION BY customerid ORDER BY event_at)::BIGINT AS balance
FROM (
    SELECT customerid, event_at, -sum({{revenue}})::BIGINT AS movement
    FROM {{distinct_events}}
    WHERE customerid IS NOT NULL
        AND amount IS NOT NULL
        AND type IN ('bet.placed', 'bet.reversed', 'bet.settled', 'bet.cashed_out', 'bet.voided')
    GROUP BY ALL
)
