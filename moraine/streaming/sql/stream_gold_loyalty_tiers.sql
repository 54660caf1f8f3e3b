WITH silver AS {{ silver_after_load }} FROM {{ tier_metrics }}
