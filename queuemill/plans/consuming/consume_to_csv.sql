SELECT
    customerid, datacontenttype, id, producttype, source, specversion, subject, time, traceid,
    traceparent, type, Transaction_BaseAmount, Transaction_CustomerAmount, Transaction_Date
FROM {{decoded}}
WHERE on_main_queue
