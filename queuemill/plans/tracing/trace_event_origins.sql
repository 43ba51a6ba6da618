WITH RECURSIVE spans AS (SELECT DISTINCT traceid, spanid, parent_spanid, service FROM trace_spans),
walk AS (
    SELECT DISTINCT
        traceparent,
        split_part(traceparent, '-', 2) AS traceid,
        split_part(traceparent, '-', 3) AS spanid,
        []::TEXT[] AS visited
    FROM bet_events
    WHERE regexp_full_match(traceparent, '[0-9a-f]{2}-[0-9a-f]{32}-[0-9a-f]{16}-[0-9a-f]{2}')
        AND split_part(traceparent, '-', 2) IN (SELECT traceid FROM spans)
    UNION ALL
    SELECT traceparent, traceid, parent_spanid, list_append(visited, spanid)
    FROM walk JOIN spans USING (traceid, spanid)
    WHERE parent_spanid IS NOT NULL AND NOT list_contains(visited, spanid)
),
ends AS (
    SELECT
        w.*,
        s.service,
        CASE
            WHEN s.spanid IS NULL THEN 'broken'
            WHEN s.parent_spanid IS NULL THEN 'rooted'
            ELSE 'loop'
        END AS status
    FROM walk AS w LEFT JOIN spans AS s ON s.traceid = w.traceid AND s.spanid = w.spanid
    QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY traceparent)
)
SELECT
    traceparent,
    status,
    CASE WHEN status = 'rooted' THEN spanid END AS root_spanid,
    CASE WHEN status = 'rooted' THEN service END AS root_service,
    CASE WHEN status = 'rooted' THEN len(visited)::INTEGER END AS depth
FROM ends
