WITH renames AS (
    SELECT entity, declared_field, candidate_field AS field, kind, max_length
    FROM {{ rename_candidates }}
    JOIN (SELECT *, field AS declared_field FROM {{ declared_fields }}) USING (entity, declared_field)
    WHERE candidate_rank = 1 AND score >= 0.5 AND place > 1 AND kind != 'time'
), offered AS (
    SELECT *, if(length(as_text) <= max_length, as_text, NULL) AS text_value,
        (CASE kind WHEN 'money' THEN as_money WHEN 'count' THEN as_count END)::DECIMAL(18, 2) AS number_value
    FROM {{ event_values }}
    JOIN renames USING (entity, field)
    JOIN (SELECT arrival_id, missing FROM {{ checked_events }} WHERE reason IS NULL) USING (arrival_id)
    WHERE list_contains(missing, declared_field)
)
SELECT arrival_id, declared_field, entity, field AS candidate_field,
    CASE WHEN text IS NULL THEN 'null' WHEN text_value IS NULL AND number_value IS NULL THEN 'unusable'
         ELSE 'healed' END AS status,
    text_value, number_value
FROM offered
