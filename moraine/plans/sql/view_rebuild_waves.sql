WITH RECURSIVE affected AS MATERIALIZED (SELECT table_name FROM {{ blast_radius_tables }}),
inner_edges AS MATERIALIZED (FROM {{ lineage_edges }} WHERE source IN (FROM affected) AND target IN (FROM affected)),
reach AS (
    FROM inner_edges UNION SELECT reach.source, step.target
    FROM reach JOIN inner_edges AS step ON step.source = reach.target
), blocked AS MATERIALIZED (
    SELECT DISTINCT target FROM reach WHERE source IN (SELECT source FROM reach WHERE source = target)
), chains AS (
    SELECT table_name, 1 AS wave FROM affected WHERE table_name NOT IN (FROM blocked)
    UNION
    SELECT target, wave + 1 FROM chains JOIN inner_edges ON source = table_name WHERE target NOT IN (FROM blocked)
)
SELECT table_name, max(wave) AS wave, count(wave) = 0 AS is_blocked,
    (SELECT count(*) FROM inner_edges WHERE target = table_name) AS affected_sources
FROM affected LEFT JOIN chains USING (table_name)
GROUP BY table_name
