WITH silver AS {{ silver_after_load }} FROM {{ state_features }}
