-- The names of the envelope's leaves, in schema order.
[
    'customerid', 'datacontenttype', 'id', 'producttype', 'source', 'specversion', 'subject',
    'time', 'traceid', 'traceparent', 'type', 'Transaction_BaseAmount',
    'Transaction_CustomerAmount', 'Transaction_Date'
]
