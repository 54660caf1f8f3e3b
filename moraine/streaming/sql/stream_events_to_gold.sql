FROM {{ events_to_gold_refresh }}
