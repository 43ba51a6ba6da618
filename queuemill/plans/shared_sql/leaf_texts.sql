-- The text of an event's leaves, in schema order.
[
    customerid, datacontenttype, id, producttype, source, specversion, subject, time, traceid,
    traceparent, type, "Transaction".BaseAmount::TEXT, "Transaction".CustomerAmount::TEXT,
    "Transaction".Date
]
