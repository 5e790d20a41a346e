SELECT CAST(timezone('UTC', window_start) AS DATE) AS report_date,
       CAST(count(*) AS INTEGER) AS total_alerts,
       CAST(count(*) FILTER (WHERE severity = 'Critical') AS INTEGER) AS critical_alerts,
       CAST(count(*) FILTER (WHERE severity = 'High') AS INTEGER) AS high_alerts,
       CAST(count(*) FILTER (WHERE severity = 'Medium') AS INTEGER) AS medium_alerts,
       CAST(count(DISTINCT patient_id) AS INTEGER) AS unique_patients,
       CAST(count(*) FILTER (WHERE arrhythmia_type = 'Bradycardia') AS INTEGER) AS bradycardia_count,
       CAST(count(*) FILTER (WHERE arrhythmia_type = 'Tachycardia') AS INTEGER) AS tachycardia_count,
       CAST(count(*) FILTER (WHERE arrhythmia_type = 'Possible_AFib') AS INTEGER) AS afib_count,
       CAST(count(*) FILTER (WHERE arrhythmia_type = 'Ventricular_Premature_Contraction') AS INTEGER) AS vpc_count,
       CAST(count(*) FILTER (WHERE arrhythmia_type = 'Atrial_Premature_Beat') AS INTEGER) AS apc_count
FROM alert_log
GROUP BY 1
