SELECT target AS table_name, source AS drifted_table, hops, version_no,
    count(*) OVER (PARTITION BY target) AS cause_count
FROM {{ view_paths }} JOIN schema_registry ON source = 'bronze.' || entity
WHERE version_no > 1 AND source != target
