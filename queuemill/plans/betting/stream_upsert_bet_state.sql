SELECT
    bet,
    id AS last_id,
    type AS last_type,
    customerid,
    amount AS last_amount,
    min(event_at) OVER (PARTITION BY bet) AS opened_at,
    event_at AS updated_at
FROM {{events}}
WHERE bet IS NOT NULL AND event_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bet
    ORDER BY event_at DESC, id DESC, type DESC NULLS LAST, customerid DESC NULLS LAST,
        amount DESC NULLS LAST
) = 1
