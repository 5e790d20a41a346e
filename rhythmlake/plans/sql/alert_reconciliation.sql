WITH /*include window_log_latest_core*/,
audit AS (SELECT patient_id, window_start, arrhythmia_type, severity FROM latest_windows WHERE requires_alert),
alerts AS (
    SELECT patient_id, window_start, arrhythmia_type, severity FROM alert_log
    QUALIFY row_number() OVER (PARTITION BY patient_id, window_start ORDER BY alert_id) = 1
)
SELECT a.patient_id, a.window_start, 'audit_only' AS side, a.arrhythmia_type, a.severity
FROM audit a
WHERE NOT EXISTS (SELECT 1 FROM alerts b WHERE b.patient_id = a.patient_id AND b.window_start = a.window_start)
UNION ALL
SELECT b.patient_id, b.window_start, 'alerts_only', b.arrhythmia_type, b.severity
FROM alerts b
WHERE NOT EXISTS (SELECT 1 FROM audit a WHERE a.patient_id = b.patient_id AND a.window_start = b.window_start)
