WITH silver AS {{ silver_cleaned_orders }} FROM {{ tier_metrics }}
