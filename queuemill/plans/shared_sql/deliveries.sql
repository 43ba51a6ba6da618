-- Deliveries with their times in UTC.
SELECT
    * REPLACE (
        timezone('UTC', enqueued_at) AS enqueued_at,
        timezone('UTC', delivered_at) AS delivered_at
    ),
    virtual_host = '/' AND queue = 'message_queue' AS on_main_queue
FROM queue_messages
