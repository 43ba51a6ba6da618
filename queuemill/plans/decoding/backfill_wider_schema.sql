SELECT
    delivery_id,
    id,
    texts['channel'] AS channel,
    integers['BaseAmount'] AS Transaction_BaseAmount,
    integers['CustomerAmount'] AS Transaction_CustomerAmount,
    inner_texts['Currency'] AS Transaction_Currency,
    texts['channel'] IS NOT NULL
        OR inner_texts['Currency'] IS NOT NULL
        OR integers['BaseAmount'] IS DISTINCT FROM narrow.Transaction_BaseAmount
        OR integers['CustomerAmount'] IS DISTINCT FROM narrow.Transaction_CustomerAmount AS changed
FROM {{decoded}} AS narrow
