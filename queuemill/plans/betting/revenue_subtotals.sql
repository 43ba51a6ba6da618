SELECT
    ['week_product', 'week', 'product', 'all'][grouping(week_start, producttype) + 1] AS level,
    week_start,
    producttype,
    count(*) AS events,
    count(DISTINCT customerid) AS customers,
    sum({{revenue}})::BIGINT AS revenue
FROM (SELECT *, date_trunc('week', event_at)::DATE AS week_start FROM {{distinct_events}})
GROUP BY CUBE (week_start, producttype)
HAVING count(*) > 0
