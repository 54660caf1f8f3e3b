WITH silver AS {{ silver_cleaned_orders }} FROM {{ state_features }}
