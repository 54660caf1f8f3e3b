WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{ bronze_rows }})
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (entity, _ingested_at))))
)
SELECT entity, _ingested_at::DATE AS ingest_date, field AS column_name, count(*) AS row_count,
    count(*) - count(cell) AS null_count, null_count / row_count AS null_rate, count(DISTINCT cell) AS distinct_count,
    (max(length(cell)) FILTER (kind = 'text'))::INT AS max_length
FROM cells JOIN {{ declared_fields }} USING (entity, field)
GROUP BY entity, ingest_date, field
