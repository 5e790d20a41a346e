WITH /*include decoded_messages*/, /*include window_features_core size_s=30 slide_us=5000000 size_us=30000000 per_row=6*/, /*include rule_table*/
SELECT patient_id, window_start, window_end, arrhythmia_type, severity, triggered_rule, heart_rate_bpm, rr_std_ms, confidence,
       CAST(beat_count AS INTEGER) AS beat_count, CAST(arrhythmia_count AS INTEGER) AS arrhythmia_count
FROM outcomes
WHERE requires_alert AND patient_id IS NOT NULL AND length(patient_id) <= 20
