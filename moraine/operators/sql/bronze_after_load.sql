-- The Bronze rows, and the first valid event of every key that they lack.
SELECT *, false AS is_new FROM {{ bronze_rows }}
UNION ALL BY NAME
SELECT *, true AS is_new FROM {{ first_valid_events }} ANTI JOIN {{ bronze_rows }} USING (entity, record_key)
