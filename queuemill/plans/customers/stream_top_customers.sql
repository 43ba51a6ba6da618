SELECT
    event_date,
    producttype,
    row_number() OVER (
        PARTITION BY event_date, producttype ORDER BY staked DESC, customerid
    )::INTEGER AS position,
    customerid, bets, staked
FROM (
    SELECT
        event_date, producttype, customerid,
        count(*) AS bets,
        coalesce(sum(amount), 0)::BIGINT AS staked
    FROM {{stakes}}
    GROUP BY ALL
)
QUALIFY position <= 10
