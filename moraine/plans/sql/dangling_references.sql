WITH edges AS {{ lineage_edges }}, known AS (SELECT table_schema || '.' || table_name FROM catalog_columns)
SELECT source AS table_name, count(*) AS reader_count, string_agg(target, ',' ORDER BY target) AS readers,
    count(*) FILTER (target IN (FROM known)) AS catalogued_readers, source IN (SELECT target FROM edges) AS is_derived
FROM edges
WHERE source NOT IN (FROM known)
GROUP BY source
