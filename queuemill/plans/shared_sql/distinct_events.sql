-- Each distinct envelope that has an event time.
SELECT DISTINCT * EXCLUDE (received_at, received_date) FROM {{events}} WHERE event_at IS NOT NULL
