WITH /*include recent_windows_core*/,
counts AS (SELECT arrhythmia_type, count(*) AS count FROM recent_windows WHERE arrhythmia_type IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, arrhythmia_type COLLATE "C") AS INTEGER) AS rank, arrhythmia_type, count
FROM counts
