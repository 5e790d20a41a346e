WITH /*include recent_alerts_core*/,
counts AS (SELECT severity, count(*) AS count FROM recent_alerts WHERE severity IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, severity COLLATE "C") AS INTEGER) AS rank, severity, count
FROM counts
