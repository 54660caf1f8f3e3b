-- For each row of the caller's "members" (document, field, nan_is_null): the field's value under every reading.
WITH picked AS (
    SELECT *, list_reverse(json_extract(document, '$.*'))[list_position(list_reverse(json_keys(document)), field)]
        AS sent
    FROM members
), cleaned AS (
    SELECT *, if(nan_is_null AND (sent ->> '$') = 'NaN', NULL, sent ->> '$') AS text,
        CASE WHEN text IS NULL THEN 'null'
             WHEN json_type(sent) = 'VARCHAR' THEN 'string'
             WHEN json_type(sent) IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(json_type(sent))
             ELSE 'number' END AS json_type,
        if(regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'), text, NULL) AS digits,
        regexp_extract(
            text,
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS written
    FROM picked
)
SELECT * EXCLUDE (written),
    if(json_type = 'string' OR regexp_full_match(text, '-?\d+'), text, NULL) AS as_text,
    try_cast(digits AS DECIMAL(18, 2)) AS as_money,
    try_cast(try_cast(digits AS DECIMAL(18, 0)) AS INTEGER) AS as_count,
    try_cast(written.clock AS TIMESTAMP) AS as_wall_time,
    as_wall_time - to_minutes(coalesce(
        if(written.sign = '-', -1, 1) * (try_cast(written.hours AS INT) * 60 + try_cast(written.minutes AS INT)), 0
    )) AS as_time,
    lower(trim(text)) IN ('on', '1', 't', 'tr', 'tru', 'true', 'y', 'ye', 'yes') AS as_flag
FROM cleaned
