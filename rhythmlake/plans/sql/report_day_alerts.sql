SELECT * FROM alert_log
WHERE severity IN ('Critical', 'High')
  AND CAST(timezone('UTC', window_start) AS DATE) = (SELECT min(CAST(timezone('UTC', window_start) AS DATE)) FROM alert_log)
