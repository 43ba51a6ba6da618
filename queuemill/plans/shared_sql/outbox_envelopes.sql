-- Outbox records with the fields that the producer derives.
SELECT
    *,
    'application/json' AS datacontenttype,
    '1.0' AS specversion,
    strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S.%f0Z') AS time,
    '00-' || traceid || '-' || spanid || '-01' AS traceparent,
    strftime(timezone('UTC', booked_at), '%Y-%m-%dT%H:%M:%S.%f0Z') AS Transaction_Date
FROM outbox_records
