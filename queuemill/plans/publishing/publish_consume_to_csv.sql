SELECT
    customerid, datacontenttype, id, producttype, source, specversion, subject, time, traceid,
    traceparent, type,
    TRY_CAST(base_amount AS INTEGER) AS Transaction_BaseAmount,
    TRY_CAST(customer_amount AS INTEGER) AS Transaction_CustomerAmount,
    Transaction_Date
FROM {{outbox_envelopes}}
