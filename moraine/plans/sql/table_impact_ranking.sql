SELECT source AS table_name, count(*) FILTER (hops = 1) AS direct_readers, count(*) AS downstream_count,
    count(*) FILTER (starts_with(target, 'gold.')) AS gold_count, rank() OVER (ORDER BY count(*) DESC) AS impact_rank
FROM {{ view_paths }}
WHERE source != target
GROUP BY source
