SELECT * EXCLUDE (_ingested_at) FROM {{ silver_after_load }}
