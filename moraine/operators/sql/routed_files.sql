-- Every file with its entity, route and the texts of its records.
SELECT *, CASE
    WHEN NOT ends_with(file_name, '.json') THEN 'ignored'
    WHEN entity NOT IN ('orders', 'customers', 'items', 'payments') THEN 'unknown_entity'
    WHEN list_bool_and([json_valid(text) AND regexp_matches(text, '^\s*\{') FOR text IN records]) THEN 'event'
    ELSE 'unreadable'
END AS route
FROM (
    SELECT *, split_part(file_name, '_', 1) AS entity,
        if(json_valid(body), [body], [line FOR line IN split(body, chr(10)) IF regexp_matches(line, '\S')]) AS records
    FROM event_files
)
