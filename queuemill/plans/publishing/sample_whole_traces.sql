SELECT traceid, id, source, type, time, timezone('UTC', received_at) AS received_at
FROM bet_events
WHERE regexp_full_match(traceid, '[0-9a-f]{31}0') AND traceid <> repeat('0', 32)
