-- The tables that the caller's "registry" shows as drifted, at 0 hops, and all that they reach.
WITH drifted AS (SELECT 'bronze.' || entity AS source FROM registry WHERE version_no > 1)
SELECT table_name, min(hops) AS hops, if(min(hops) = 0, 'DRIFT', 'AFFECTED') AS status
FROM (
    SELECT source AS table_name, 0 AS hops FROM drifted
    UNION ALL SELECT target, hops FROM {{ view_paths }} SEMI JOIN drifted USING (source)
)
GROUP BY table_name
