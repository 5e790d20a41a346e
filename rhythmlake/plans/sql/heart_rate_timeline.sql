WITH /*include recent_windows_core*/
SELECT patient_id,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY window_start, processing_ts) AS INTEGER) AS seq,
       window_start, heart_rate_bpm, coalesce(arrhythmia_type, 'UNKNOWN') AS arrhythmia_type
FROM recent_windows
