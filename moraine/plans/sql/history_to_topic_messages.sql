SELECT 'shop_' || entity AS topic, record_key FROM {{ history_events }}
