-- Shared CTE: the latest 600 stored windows.
recent_windows AS (
    SELECT * FROM window_log
    ORDER BY window_start DESC, patient_id COLLATE "C" ASC NULLS LAST, processing_ts DESC
    LIMIT 600
)
