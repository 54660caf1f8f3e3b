WITH reach AS (SELECT source, target FROM {{ view_paths }}),
members AS (
    SELECT source AS table_name, min(target) AS group_id, count(*) AS group_size
    FROM (FROM reach INTERSECT SELECT target, source FROM reach)
    GROUP BY source
), inner_edges AS (
    SELECT tail.group_id, count(*) AS group_edges
    FROM {{ lineage_edges }}
    JOIN members AS tail ON tail.table_name = source
    JOIN members AS head ON head.table_name = target AND head.group_id = tail.group_id
    GROUP BY ALL
)
FROM members JOIN inner_edges USING (group_id)
