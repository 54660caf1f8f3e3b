SELECT 'bronze.' || entity AS table_name, version_no, len(field_names)::INT AS field_count, saved_at,
    coalesce(max(saved_at) OVER (), make_timestamp(epoch_us(now()))) AS last_change
FROM schema_registry
QUALIFY version_no > 1
