-- The UTC time that the value "text" names, if it is readable.
CASE WHEN regexp_full_match(
    text,
    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))'
) THEN timezone('UTC', TRY_CAST(text AS TIMESTAMPTZ)) END
