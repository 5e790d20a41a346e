-- Shared CTE: latest written version of each stored window.
latest_windows AS (
    SELECT * FROM window_log
    QUALIFY row_number() OVER (PARTITION BY patient_id, window_start ORDER BY processing_ts DESC) = 1
)
