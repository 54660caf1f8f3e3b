SELECT target AS table_name, count(*) AS upstream_count, count(*) FILTER (is_base) AS base_count,
    coalesce(string_agg(source, ',' ORDER BY source) FILTER (is_base), '') AS base_tables, max(hops) AS depth
FROM (SELECT *, source NOT IN (SELECT target FROM {{ lineage_edges }}) AS is_base FROM {{ view_paths }})
WHERE starts_with(target, 'gold.') AND source != target
GROUP BY target
