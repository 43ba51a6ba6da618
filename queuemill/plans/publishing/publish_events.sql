SELECT
    'message_queue' AS queue,
    to_json(struct_pack(
        customerid, datacontenttype, id, producttype, source, specversion, subject, time, traceid,
        traceparent, type,
        "Transaction" := struct_pack(
            BaseAmount := base_amount, CustomerAmount := customer_amount, "Date" := Transaction_Date
        )
    ))::TEXT AS body,
    id,
    time,
    traceparent,
    base_amount AS Transaction_BaseAmount,
    customer_amount AS Transaction_CustomerAmount
FROM {{outbox_envelopes}}
