WITH /*include window_log_latest_core*/
SELECT CAST(timezone('UTC', window_start) AS DATE) AS report_date, patient_id,
       count(*) AS windows,
       CAST(count(*) FILTER (WHERE requires_alert) AS BIGINT) AS alert_windows,
       CAST(count(*) FILTER (WHERE arrhythmia_type = 'Poor_Signal_Quality') AS BIGINT) AS poor_signal,
       avg(heart_rate_bpm) AS mean_heart_rate_bpm
FROM latest_windows
GROUP BY ALL
