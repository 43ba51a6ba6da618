SELECT
    timezone('UTC', received_at) AS received_at,
    id,
    to_json(struct_pack(
        customerid, datacontenttype, id, producttype, source, specversion, subject, time, traceid,
        traceparent, type, "Transaction"
    ))::TEXT AS body
FROM bet_events
