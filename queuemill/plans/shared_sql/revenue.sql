-- What a row with "type" and "amount" earns the house.
coalesce(amount::BIGINT, 0) * CASE
    WHEN type IN ('bet.placed', 'bet.reversed') THEN 1
    WHEN type IN ('bet.settled', 'bet.cashed_out', 'bet.voided') THEN -1
    ELSE 0
END
