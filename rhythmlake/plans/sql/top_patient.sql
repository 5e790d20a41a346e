WITH /*include severe_counts_core*/
SELECT report_date, patient_id, alert_count FROM severe
QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY alert_count DESC, patient_id COLLATE "C") = 1
