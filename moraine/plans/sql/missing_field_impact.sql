SELECT source AS table_name, field, target AS view_name, count(DISTINCT script_path) AS script_count
FROM {{ view_reads }} JOIN {{ registry_catalog_gaps }} ON source = 'bronze.' || entity
WHERE gap = 'missing' AND regexp_matches(definition, '(^|\W)' || regexp_escape(field) || '($|\W)')
GROUP BY ALL
