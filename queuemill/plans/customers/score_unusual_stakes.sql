WITH stakes AS (
    SELECT * EXCLUDE (received_at, received_date), min(received_at) AS first_received_at
    FROM {{events}}
    WHERE type = 'bet.placed' AND customerid IS NOT NULL AND amount > 0
    GROUP BY ALL
),
profiles AS (
    SELECT
        customerid,
        median(amount::DOUBLE) AS usual_stake,
        greatest(mad(amount::DOUBLE), 1) AS spread
    FROM stakes
    WHERE first_received_at < '2025-03-24'
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT
    id,
    customerid,
    first_received_at AS received_at,
    amount AS stake,
    usual_stake,
    0.6745 * (amount - usual_stake) / spread AS score,
    coalesce(score > 3.5, false) AS unusual
FROM stakes LEFT JOIN profiles USING (customerid)
WHERE first_received_at >= '2025-03-24'
