SELECT * EXCLUDE (line_no) FROM {{ history_events }}
