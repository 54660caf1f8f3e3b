SELECT table_name, split_part(table_name, '.', 1) AS layer, hops, drifted_table AS nearest_source
FROM {{ drift_root_causes }} ANTI JOIN {{ drifted_tables }} USING (table_name)
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY hops, drifted_table) = 1
