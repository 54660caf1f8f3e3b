SELECT entity, field, count(*) AS row_count, count(*) - count(text) AS null_count,
    row_count / max(table_rows) AS row_share,
    string_agg(DISTINCT json_type, ',' ORDER BY json_type) AS json_types,
    min(_ingested_at) AS first_seen, max(_ingested_at) AS last_seen,
    entity = 'items' AND field IN ('item_price', 'burst_flag')
        OR entity = 'orders' AND field IN ('original_timestamp', 'loyalty_tier') AS used_by_silver
FROM {{ rescued_values }}
JOIN (SELECT entity, count(*) AS table_rows FROM {{ bronze_rows }} GROUP BY entity) USING (entity)
GROUP BY entity, field
