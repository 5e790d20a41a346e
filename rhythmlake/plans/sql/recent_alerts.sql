WITH /*include recent_alerts_core*/
SELECT * FROM recent_alerts
