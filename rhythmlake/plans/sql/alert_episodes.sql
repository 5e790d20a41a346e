WITH ordered AS (
    SELECT patient_id, arrhythmia_type, window_start, window_end, severity,
           max(window_end) OVER (PARTITION BY patient_id, arrhythmia_type ORDER BY window_start, window_end
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM alert_log
),
numbered AS (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR window_start > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY patient_id, arrhythmia_type ORDER BY window_start, window_end
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
    FROM ordered
)
SELECT patient_id, arrhythmia_type, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(DISTINCT window_start) AS windows, count(*) AS alerts,
       CASE max(CASE severity WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 WHEN 'Critical' THEN 3 END)
            WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' WHEN 2 THEN 'High' WHEN 3 THEN 'Critical' END AS peak_severity
FROM numbered
GROUP BY patient_id, arrhythmia_type, ep
