-- Account versions in UTC, without those that a later entry for the same instant overrides.
SELECT * REPLACE (timezone('UTC', valid_from) AS valid_from)
FROM account_versions
QUALIFY version_id = max(version_id) OVER (PARTITION BY customerid, valid_from)
