SELECT
    source,
    id,
    messages,
    len(contents) AS versions,
    array_to_string(list_filter({{leaf_names}}, lambda name, n: len(
        list_filter(contents, lambda content: content[n] IS DISTINCT FROM contents[1][n])
    ) > 0), ',') AS differing
FROM (
    SELECT source, id, count(*) AS messages, list(DISTINCT {{leaf_texts}}) AS contents
    FROM bet_events
    WHERE id <> ''
    GROUP BY ALL
)
WHERE len(contents) > 1
