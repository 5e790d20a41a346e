-- Shared CTE: the latest 200 stored alerts, ranked.
recent_alerts AS (
    SELECT CAST(row_number() OVER (ORDER BY window_start DESC, patient_id COLLATE "C", alert_id) AS INTEGER) AS rank,
           patient_id, window_start, arrhythmia_type, severity, triggered_rule, heart_rate_bpm, beat_count, arrhythmia_count
    FROM alert_log
    ORDER BY window_start DESC, patient_id COLLATE "C", alert_id
    LIMIT 200
)
