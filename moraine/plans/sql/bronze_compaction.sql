SELECT entity, _ingested_at::DATE AS ingest_date, count(*) AS row_count, min(record_key) AS min_key,
    max(record_key) AS max_key, count(*) FILTER (rescued_keys > 0) AS rescued_rows, max(_ingested_at)
        AS last_ingested_at
FROM (SELECT *, len(try(json_keys(_rescued_data))) AS rescued_keys FROM {{ bronze_rows }})
GROUP BY ALL
