WITH parsed AS (FROM {{ parsed_events }}),
lacking AS (
    SELECT *, count(*) OVER (PARTITION BY entity, declared_field) AS missing_count
    FROM (SELECT arrival_id, entity, unnest(missing) AS declared_field FROM parsed)
), extra AS (
    SELECT *, count(*) OVER (PARTITION BY entity, candidate_field) AS candidate_count
    FROM (SELECT arrival_id, entity, unnest(undeclared) AS candidate_field FROM parsed)
), pairs AS (
    SELECT entity, declared_field, candidate_field, count(*) AS together, missing_count, candidate_count
    FROM lacking JOIN extra USING (arrival_id, entity)
    GROUP BY ALL
)
SELECT *, together / (missing_count + candidate_count - together) AS score,
    (row_number() OVER (PARTITION BY entity, declared_field ORDER BY score DESC, candidate_field))::INT
        AS candidate_rank
FROM pairs
