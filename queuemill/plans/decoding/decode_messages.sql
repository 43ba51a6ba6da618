SELECT
    delivery_id,
    customerid, datacontenttype, id, producttype, source, specversion, subject, time, traceid,
    traceparent, type, Transaction_BaseAmount, Transaction_CustomerAmount, Transaction_Date,
    fault IS NOT NULL AS corrupt
FROM {{decoded}}
