-- Shared CTE: Critical and High alerts per UTC day and patient.
severe AS (
    SELECT CAST(timezone('UTC', window_start) AS DATE) AS report_date, patient_id, count(*) AS alert_count
    FROM alert_log WHERE severity IN ('Critical', 'High')
    GROUP BY 1, 2
)
