-- The fewest hops between all tables that a path joins; a table on a cycle reaches itself.
WITH RECURSIVE edges AS MATERIALIZED (FROM {{ lineage_edges }}),
paths(source, target, hops) USING KEY (source, target) AS (
    SELECT source, target, 1 FROM edges
    UNION ALL
    SELECT DISTINCT paths.source, edges.target, paths.hops + 1
    FROM paths JOIN edges ON edges.source = paths.target
    WHERE NOT EXISTS (FROM recurring.paths AS known WHERE known.source = paths.source AND known.target = edges.target)
)
FROM paths
