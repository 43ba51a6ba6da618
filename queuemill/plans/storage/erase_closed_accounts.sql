WITH spellings AS (
    SELECT
        customerid,
        translate(
            trim(customerid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS folded
    FROM (SELECT customerid FROM account_versions UNION SELECT customerid FROM bet_events)
),
closed AS (
    SELECT folded
    FROM account_versions JOIN spellings USING (customerid)
    QUALIFY status = 'closed' AND 1 = row_number() OVER (
        PARTITION BY customerid ORDER BY valid_from DESC, version_id DESC
    )
)
SELECT
    received_date,
    count(*) FILTER (gone) AS erased,
    count(*) FILTER (NOT gone) AS kept,
    coalesce(sum(amount) FILTER (NOT gone), 0)::BIGINT AS kept_base_total
FROM (
    SELECT *, coalesce(folded IN (SELECT folded FROM closed), false) AS gone
    FROM {{events}} LEFT JOIN spellings USING (customerid)
)
GROUP BY ALL
