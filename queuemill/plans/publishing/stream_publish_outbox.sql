SELECT DISTINCT ON (record_id)
    id, source, type, customerid, time, base_amount AS Transaction_BaseAmount
FROM {{outbox_envelopes}}
