WITH /*include recent_windows_core*/, /*include recent_alerts_core*/
SELECT (SELECT count(*) FROM recent_windows) AS windows,
       (SELECT count(DISTINCT patient_id) FROM recent_windows) AS patients,
       (SELECT count(*) FROM recent_alerts) AS alerts,
       (SELECT CAST(count(*) FILTER (WHERE severity = 'Critical') AS BIGINT) FROM recent_alerts) AS critical,
       coalesce((SELECT strftime(timezone('UTC', max(window_start)), '%H:%M:%S') FROM recent_windows), '—') AS last_ts
