SELECT * FROM alert_log
QUALIFY row_number() OVER (PARTITION BY patient_id, window_start ORDER BY alert_id) = 1
