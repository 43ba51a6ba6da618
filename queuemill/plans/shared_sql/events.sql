-- Events with their leaves, bet, step and UTC times.
SELECT
    * REPLACE (timezone('UTC', received_at) AS received_at),
    "Transaction".BaseAmount AS Transaction_BaseAmount,
    "Transaction".CustomerAmount AS Transaction_CustomerAmount,
    "Transaction".Date AS Transaction_Date,
    "Transaction".BaseAmount AS amount,
    nullif(regexp_extract(id, '^([^-]+)-', 1), '') AS bet,
    TRY_CAST(regexp_extract(id, '^[^-]+-([0-9]{1,4})([^0-9]|$)', 1) AS INTEGER) AS step,
    instants[1] AS event_at,
    instants[2] AS booked_at,
    instants[1]::DATE AS event_date,
    timezone('UTC', received_at)::DATE AS received_date
FROM (
    SELECT *, list_transform([time, "Transaction".Date], lambda text: {{instant}}) AS instants
    FROM bet_events
)
