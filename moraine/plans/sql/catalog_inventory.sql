SELECT table_schema, table_name, count(*) AS column_count,
    string_agg(
        column_name || ' ' || data_type.replace('character varying', 'varchar').replace('timestamp without time zone',
            'timestamp'),
        ', ' ORDER BY ordinal_position, column_name
    ) AS column_list,
    count(*) OVER () AS total_tables, (sum(count(*)) OVER ())::BIGINT AS total_columns
FROM catalog_columns
WHERE table_schema IN ('bronze', 'silver', 'gold')
GROUP BY table_schema, table_name
